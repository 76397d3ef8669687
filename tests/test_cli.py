import pytest

from starshelf.cli import main
from starshelf.plans import backfill, export, layouts
from starshelf.queries import get_query_catalog
from starshelf.streaming.monitors import OutlierRatings
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def dump(tmp_path):
    path = tmp_path / "dump.json"
    review = '{"reviewerID": "u1", "asin": "007", "overall": 5, "reviewTime": "03 5, 2005"}\n'
    path.write_text(review * 2 + "{}\n")
    return str(path)


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_query_catalog()
    )


def test_report_prints_selected_sections(dump, capsys):
    sections = [
        "--section",
        "total_review_count",
        "--section",
        "yearly_top_rated_products",
    ]
    main(["report", dump, "--url-prefix", "shop/", *sections])
    stdout = capsys.readouterr().out
    assert "shop/007" in stdout
    assert "top_reviewers" not in stdout


def test_schema_and_export(spark, dump, tmp_path, capsys):
    main(["schema", dump])
    assert "reviewerID" in capsys.readouterr().out
    main(["export", dump, str(tmp_path), "--places", "1"])
    assert_rows(export.read_top_reviewers(spark, str(tmp_path)), [("u1", 2)])


def test_downstream_jobs_read_load_output(spark, dump, tmp_path):
    main(["load", dump, str(tmp_path)])
    for command in ("by-year", "by-stars", "backfill"):
        main([command, f"{tmp_path}/accepted", f"{tmp_path}/{command}"])
    assert_rows(
        layouts.read_by_year(spark, f"{tmp_path}/by-year").select("year"), [(2005,)] * 2
    )
    assert layouts.read_by_stars(spark, f"{tmp_path}/by-stars").count() == 2
    assert backfill.read_yearly_report(spark, f"{tmp_path}/backfill").count() == 23 + 4
