from starshelf.cli import main

main()
