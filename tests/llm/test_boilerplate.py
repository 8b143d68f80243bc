"""Test that lines shared by many sites are removed and all other content is preserved."""

from tests.llm.documents import documents, edge_case_rows, generate_text
from tests.support import (
    assert_matches_sql,
    create_df,
    collect_sorted_rows,
    collect_sorted_values,
)
from wardstar.llm import queries
from wardstar.llm.boilerplate import remove_boilerplate, find_boilerplate_lines

ROWS = [
    (1, "Menu\nfirst story\n\nMenu", "a"),
    (2, " Menu \r\nsecond story\n\nshared by two", "b"),
    (3, "Menu", "c"),
    (4, "shared by two\n\nown footer", "c"),
    (5, "own footer\nown footer", "c"),
    (6, "shared by two\nMenu\nown footer", None),
    (None, "Menu\nno id", "a"),
]


def test_removes_only_lines_meeting_distinct_site_threshold(spread_out):
    edge_cases = edge_case_rows(100)
    docs = documents(spread_out, [*ROWS, ROWS[0], *edge_cases])
    cleaned = remove_boilerplate(docs)
    assert cleaned.columns == [*docs.columns, "lines_removed"]
    expected = [
        (1, "first story\n", 2),
        (1, "first story\n", 2),
        (2, "second story\n\nshared by two", 1),
        (3, "", 1),
        (4, "shared by two\n\nown footer", 0),
        (5, "own footer\nown footer", 0),
        (6, "shared by two\nown footer", 1),
        (None, "no id", 1),
        *((*row, 0) for row in edge_cases),
    ]
    actual = collect_sorted_rows(cleaned, "doc_id", "text", "lines_removed")
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_keep_first_preserves_first_copy_of_mirrored_article(spark):
    article = f"{generate_text(1, 60)}\n{generate_text(2, 60)}"
    docs = documents(
        spark, [(doc_id, article, f"site {doc_id}") for doc_id in (7, 3, 9, None)]
    )
    cleaned = remove_boilerplate(docs, keep_first=True)
    assert collect_sorted_rows(cleaned, "doc_id", "text") == [
        (None, ""),
        (3, article),
        (7, ""),
        (9, ""),
    ]


def test_removes_all_boilerplate_from_very_long_documents(spark):
    boilerplate = "\n".join(map(str, range(60_000)))
    docs = documents(spark, [(n, f"{boilerplate}\nown {n}", str(n)) for n in range(3)])
    cleaned = remove_boilerplate(docs).filter("text != ''")
    assert collect_sorted_rows(cleaned, "text", "lines_removed") == [
        (f"own {n}", 60_000) for n in range(3)
    ]


def test_threshold_is_exact_with_low_precision_sketches(spread_out):
    rows = [
        ((site,), line * 1_000 + site, line)
        for line in [*range(90, 110), 5, 900]
        for site in [*range(line), 0, 0]
    ]
    occurrences = create_df(
        spread_out, "document struct<doc_id: long>, site long, line long", rows
    )
    actual = find_boilerplate_lines(occurrences, min_sites=100, sketch_bits=6)
    assert collect_sorted_values(actual, "line") == [*range(100, 110), 900]


def test_empty_corpus(spark):
    assert remove_boilerplate(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    result = queries.texts_without_boilerplate(spark, str(data_dir)).toArrow()
    assert_matches_sql(result, queries.TEXTS_WITHOUT_BOILERPLATE_SQL, data_dir)
