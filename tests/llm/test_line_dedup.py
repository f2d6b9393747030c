import random
from collections import defaultdict

from holdfast.llm.jobs import line_dedup
from holdfast.llm.line_dedup import drop_repeated_lines
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, lower_ascii, generate_text

NOTICE = "All rights reserved by the author"


def reference_line_dedup(rows):
    def dedup_key(line):
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(dedup_key(line)) >= 20:
                doc_ids[dedup_key(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            x
            for x in lines
            if len(doc_ids[dedup_key(x)]) < 3 or doc_id == max(doc_ids[dedup_key(x)])
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def test_keeps_repeated_line_only_in_document_with_largest_id(spark):
    rows = [
        (1, f"first\n{NOTICE}\n\nlast"),
        (2, f"\t{NOTICE.upper()} \r"),
        (3, f"{NOTICE}\nmiddle\n{NOTICE}"),
        (None, f"{NOTICE}\nno id"),
        (4, None),
    ]
    expected = [
        (1, "first\n\nlast", 4, 1),
        (2, "", 1, 1),
        (3, rows[2][1], 3, 0),
        (None, "no id", 2, 1),
        (4, "", 1, 0),
    ]
    assert_rows_equal(drop_repeated_lines(make_df(spark, rows)), expected)


def test_matches_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    lines = [generate_text(rng, rng.randint(1, 8)) for _ in range(150)]
    lines += ["é" * 19, "é" * 20, "É" * 20, "😀" * 19, "É" * 19 + "A", "É" * 19 + "a"]
    lines += ["\u00a0" + NOTICE]
    texts = ["\n".join(rng.choices([*lines, *[NOTICE] * 50], k=6)) for _ in range(120)]
    rows = [
        (rng.choice([None, *range(100)]), text)
        for text in [*texts, *EDGE_CASE_TEXTS * 3]
    ]
    rows += [rows[0]] * 3 + [(7, "\n".join(lines * 200))]
    assert_rows_equal(
        drop_repeated_lines(make_df(spark, rows)), reference_line_dedup(rows)
    )


def test_job_matches_reference_sql(spark, source):
    assert_matches_sql(line_dedup(spark, source), source, "line_dedup")
