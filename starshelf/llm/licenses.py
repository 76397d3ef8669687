"""Detect the license of each file so that a corpus can be filtered to openly licensed files.

License files and passages from all files are encoded as sparse TF-IDF vectors, and each passage is
matched to the license template with the highest cosine similarity. A file that declares no license
inherits from the license file in its nearest ancestor directory.
"""

import json
import math
import re
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.llm.expressions import literals_to_regex, bind, text_or_empty
from starshelf.llm.license_templates import TEMPLATES
from starshelf.operators.joins import lookup_join
from starshelf.sources.scratch import materialize

# Matches names like LICENSE, LICENCE.txt, LICENSE-MIT or COPYING.md, but not license.py.
LICENSE_FILE_PATTERN = r"(?i)(?:\A|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][\w-]+(?:\.\d+)*)?(?:\.(?:txt|md|rst))?\z"

# Terms are runs of letters and digits. A version like 2.0 is one term.
_TERM_PATTERN = r"[\p{L}\p{N}]+(?:\.[0-9]+)?"
_TEMPLATE_TERM_PATTERN = re.compile(r"[^\W_]+(?:\.[0-9]+)?")
_COMMENT_BLOCK_PATTERN = r"(?md)(?:^[ \t]*(?:#|//|/?\*|--|;|%).*\n?)++"
_BLANK_LINE_PATTERN = r"\n[ \t\r]*\n"
_ROUNDING_TOLERANCE = 1e-8
# Template words that also appear in almost any English text.
_STOP_WORDS = {
    "the",
    "this",
    "that",
    "with",
    "from",
    "and",
    "for",
    "was",
    "are",
    "not",
    "you",
}


class LicenseTemplates:
    """License texts as L2-normalized TF-IDF vectors, plus an SPDX tag template for each license.

    A term's weight is `1 + log(count)` times its IDF over the templates, so a file's result does
    not depend on other files. Out-of-vocabulary terms get the highest IDF.
    """

    def __init__(self, texts: Mapping[str, Sequence[str]] = TEMPLATES) -> None:
        template_counts = [
            (
                name,
                Counter(
                    _TEMPLATE_TERM_PATTERN.findall(
                        text.lower().replace("licenc", "licens")
                    )
                ),
            )
            for name, variants in texts.items()
            for text in (*variants, f"SPDX-License-Identifier: {name}")
        ]
        doc_freq = Counter(term for _, counts in template_counts for term in counts)
        self.unseen_idf = 1 + math.log(1 + len(template_counts))
        self.idf = {
            term: self.unseen_idf - math.log(1 + n) for term, n in doc_freq.items()
        }
        self.vectors: list[tuple[str, float, dict[str, float]]] = []
        for name, counts in template_counts:
            weights = {
                term: (1 + math.log(n)) * self.idf[term] for term, n in counts.items()
            }
            norm = math.hypot(*weights.values())
            self.vectors.append(
                (name, norm, {term: w / norm for term, w in weights.items()})
            )

    def postings(self, threshold: float) -> list[dict]:
        """Return each template with its index `terms` for prefix filtering.

        A text must contain one of these terms to reach the threshold. Long terms tend to be rare,
        so they are selected first, until the norm of the remaining vector is below the threshold.
        """
        rows = []
        for name, norm, vector in self.vectors:
            candidates = sorted(
                vector, key=lambda t: (t not in _STOP_WORDS, len(t), vector[t])
            )
            terms, remaining_sq_norm = [], 1.0
            while (
                candidates and remaining_sq_norm >= threshold**2 - _ROUNDING_TOLERANCE
            ):
                terms.append(candidates.pop())
                remaining_sq_norm -= vector[terms[-1]] ** 2
            rows.append(
                {"terms": terms, "license": name, "norm": norm, "template": vector}
            )
        return rows

    def is_known(self, term: Column) -> Column:
        """Return whether the term appears in any template."""
        return term.isin(list(self.idf))

    def may_reach(self, terms: Column, threshold: float) -> Column:
        """Return false only if a text has too few known terms to reach the similarity threshold.

        In units of the maximum IDF, each distinct unknown term adds at least 1 to the vector's
        squared norm, and each occurrence of a known term adds at most 4 / e.
        """
        known_count = F.size(F.filter(terms, self.is_known))
        min_share = threshold**2 - _ROUNDING_TOLERANCE
        bound_factor = 4 / math.e * (1 - min_share) + min_share
        return known_count * bound_factor >= F.size(F.array_distinct(terms)) * min_share

    def unit_vector(self, terms: Column) -> Column:
        """Return the normalized TF-IDF vector as (`term`, `weight`) structs for known terms."""
        idf = _typed_literal(self.idf, "map<string, double>")

        def build_entry(term: Column, count: Column) -> Column:
            term_idf = F.when(self.is_known(term), idf[term]).otherwise(self.unseen_idf)
            return F.struct(
                term.alias("term"), ((1 + F.log(count)) * term_idf).alias("weight")
            )

        def compute_tf_idf(sorted_terms: Column) -> Column:
            indices = F.sequence(F.lit(0), F.size(sorted_terms))
            run_offsets = F.filter(
                indices,
                lambda i: ~F.get(sorted_terms, i).eqNullSafe(
                    F.get(sorted_terms, i - 1)
                ),
            )
            return bind(
                run_offsets,
                lambda offsets: _map_adjacent_pairs(
                    offsets, lambda a, b: build_entry(sorted_terms[a], b - a)
                ),
            )

        def scale_known_entries(entries: Column, norm: Column) -> Column:
            known_entries = F.filter(entries, lambda x: self.is_known(x.term))
            return F.transform(
                known_entries, lambda x: x.withField("weight", x.weight / norm)
            )

        def normalize(entries: Column) -> Column:
            norm = F.sqrt(
                F.aggregate(entries, F.lit(0.0), lambda acc, x: acc + x.weight**2)
            )
            return bind(
                norm, lambda bound_norm: scale_known_entries(entries, bound_norm)
            )

        return bind(bind(F.sort_array(terms), compute_tf_idf), normalize)


def detect_declared_licenses(
    files: DataFrame, templates: LicenseTemplates | None = None, threshold: float = 0.7
) -> DataFrame:
    """Return each declared `license` and its `similarity` per `file` (a `doc_id`, `path` struct).

    Headers may appear anywhere in the text, so every comment block, paragraph and line is scored.
    License files are also scored as a whole. `evidence` is the similarity times the template's
    norm, so a full license text outranks an "All rights reserved" notice above it.
    """
    templates = templates or LicenseTemplates()
    postings = templates.postings(threshold)
    posting_schema = "terms: array<string>, license: string, norm: double, template: map<string, double>"
    one_row = files.sparkSession.range(1, numPartitions=1)
    index = one_row.select(
        F.inline(_typed_literal(postings, f"array<struct<{posting_schema}>>"))
    )
    index = index.select("*", F.posexplode("terms").alias("place", "term"))
    index = index.withColumn("earlier", F.slice("terms", 1, F.col("place"))).drop(
        "terms"
    )

    passages = _extract_candidate_passages(
        files, {term for posting in postings for term in posting["terms"]}
    )
    passages = passages.withColumn(
        "terms", F.regexp_extract_all("passage", F.lit(_TERM_PATTERN), 0)
    )
    terms = F.col("terms")
    # Wrap the vector in a generator so that downstream filters do not recompute it.
    vector = F.when(
        templates.may_reach(terms, threshold), F.array(templates.unit_vector(terms))
    )
    vector = F.explode(vector).alias("vector")
    vectors = passages.select("file", F.xxhash64("passage").alias("passage"), vector)
    pairs = vectors.withColumn("term", F.explode("vector.term")).join(
        F.broadcast(index), "term"
    )
    products = F.transform("vector", lambda x: x.weight * F.col("template")[x.term])
    cosine = F.aggregate(F.array_compact(products), F.lit(0.0), lambda acc, x: acc + x)
    # Score each passage-template pair once, on its first shared term, and shuffle only matches.
    cosine = F.when(~F.arrays_overlap("vector.term", "earlier"), cosine)
    matches = pairs.withColumn("similarity", F.round(cosine, 9)).filter(
        f"similarity >= {threshold}"
    )
    best_match = F.max(F.struct("similarity", "license", "norm")).alias("closest")
    matches = matches.groupBy("file", "passage").agg(best_match)
    evidence = (F.col("similarity") * F.col("norm")).alias("evidence")
    max_evidence = F.max(F.struct(evidence, "similarity")).alias("strongest")
    declared = (
        matches.select("file", "closest.*").groupBy("file", "license").agg(max_evidence)
    )
    return declared.select("file", "license", "strongest.*")


def scan_licenses(
    files: DataFrame, templates: LicenseTemplates | None = None, threshold: float = 0.7
) -> DataFrame:
    """Resolve the effective `license` and its origin for each (`doc_id`, `path`, `text`) row.

    `origin` is 'license_file' or 'header' if the file declares a license, 'inherited' if a license
    file in its directory or nearest ancestor does, and 'none' otherwise. `stated_in` is the path
    of the declaring file, `similarity` is that match's cosine similarity, and `all_stated` lists
    every license the file itself declares. The match with the highest evidence is chosen, with
    ties broken by license name and then path, both descending.

    Paths are separated by '/'. Null or empty text declares no license, and text is never truncated.
    Files with a null path are excluded from inheritance. `doc_id` may be null, duplicate rows get
    the same result, empty input returns no rows, and other columns are ignored.
    """
    best_match = F.max(
        F.struct("evidence", "license", F.col("file.path"), "similarity")
    )
    by_file = detect_declared_licenses(files, templates, threshold).groupBy("file")
    declared = materialize(
        by_file.agg(
            best_match.alias("own"), F.collect_list("license").alias("all_stated")
        )
    )

    file_dirs = files.select(_file_key(), _directory(F.col("path")))
    inherited = _resolve_inherited_licenses(
        file_dirs.select("directory").dropna().distinct(), declared
    )
    joined = lookup_join(file_dirs, declared, ["file"], "left")
    joined = lookup_join(materialize(joined), inherited, ["directory"], "left")

    origin = (
        F.when(F.col("own.path").rlike(LICENSE_FILE_PATTERN), "license_file")
        .when(F.col("own").isNotNull(), "header")
        .when(F.col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    effective_license = F.coalesce("own", "inherited")
    return joined.select(
        "file.*",
        effective_license["license"].alias("license"),
        origin.alias("origin"),
        effective_license["path"].alias("stated_in"),
        effective_license["similarity"].alias("similarity"),
        F.coalesce(F.sort_array("all_stated"), F.array()).alias("all_stated"),
    )


def _typed_literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _map_adjacent_pairs(
    values: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func` to each pair of consecutive array elements."""
    return F.transform(
        F.slice(values, 2, F.size(values)), lambda x, i: func(values[i], x)
    )


def _file_key() -> Column:
    return F.struct("doc_id", "path").alias("file")


def _directory(path: Column) -> Column:
    """Return the path through its last slash, or an empty string for a top-level file."""
    return F.regexp_extract(path, r"(?s)\A(.*/)?", 0).alias("directory")


def _extract_candidate_passages(files: DataFrame, index_terms: set[str]) -> DataFrame:
    """Extract passages containing an index term. No others can match, so most texts aren't split."""
    term_pattern = rf"(?<![a-z0-9]){literals_to_regex(index_terms)}(?![a-z0-9])"
    text = F.col("text")
    passages = F.concat(
        F.split(text, "\n"),
        F.split(text, _BLANK_LINE_PATTERN),
        F.regexp_extract_all(text, F.lit(_COMMENT_BLOCK_PATTERN), 0),
        F.array(F.when(F.col("file.path").rlike(LICENSE_FILE_PATTERN), text)),
    )
    passages = F.filter(
        F.array_distinct(passages), lambda passage: passage.rlike(term_pattern)
    )
    normalized_text = F.replace(
        F.lower(text_or_empty()), F.lit("licenc"), F.lit("licens")
    )
    return files.select(_file_key(), normalized_text.alias("text")).select(
        "file", F.explode(F.when(text.rlike(term_pattern), passages)).alias("passage")
    )


def _resolve_inherited_licenses(
    directories: DataFrame, declared: DataFrame
) -> DataFrame:
    """Resolve each directory's license from its own license file or its nearest ancestor's."""
    dir_licenses = declared.filter(F.col("own.path").rlike(LICENSE_FILE_PATTERN))
    ancestor = _directory(F.col("own.path")).alias("ancestor")
    dir_licenses = dir_licenses.groupBy(ancestor).agg(F.max("own").alias("inherited"))

    def build_prefixes(segments: Column) -> Column:
        prefixes = F.transform(
            segments, lambda _, i: F.array_append(F.slice(segments, 1, i), "")
        )
        return F.transform(prefixes, lambda prefix: F.array_join(prefix, "/"))

    ancestors = F.explode(bind(F.split("directory", "/"), build_prefixes)).alias(
        "ancestor"
    )
    candidates = lookup_join(
        materialize(directories).select("*", ancestors), dir_licenses, ["ancestor"]
    )
    nearest = F.max_by("inherited", F.length("ancestor")).alias("inherited")
    return candidates.groupBy("directory").agg(nearest)
