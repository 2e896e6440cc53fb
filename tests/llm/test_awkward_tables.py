"""Edge cases for every operator: empty input, all-null rows, duplicates and column name conflicts."""

import pytest
from pyspark.sql.functions import lit

from shelftally.llm.decontamination import contamination_report, drop_contaminated
from shelftally.llm.language import LanguageModel, identify_languages
from shelftally.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from shelftally.llm.packing import pack_documents
from shelftally.llm.pages.extraction import extract_main_text
from shelftally.llm.quality import keep_good_documents, quality_report
from shelftally.llm.secret_scan import redact_secrets, scan_secrets
from shelftally.llm.substrings import remove_repeated_passages
from shelftally.llm.token_counts import count_tokens
from shelftally.llm.token_store import TokenStore
from shelftally.llm.tokenizer import TokenizerFile
from shelftally.session import run_concurrently, create_scratch_folder
from tests.llm.corpus import documents, prose
from tests.support import make_df, collect_sorted_rows

CONFLICTING_COLUMNS = (
    "key row rank n n_words n_tokens kept counts group fences fingerprint leader bag start end"
    " spans score bucket lane digest intervals host wrapper origin part a.b"
).split()


def tokenizer():
    return TokenizerFile.read("byte_bpe_50k.json")


def make_benchmark(docs):
    return make_df(
        docs.sparkSession, [(None, prose("item", 30))], "item_id long, text string"
    )


def languages(docs):
    return identify_languages(
        docs, LanguageModel.fit(documents(docs.sparkSession, [prose(1)]))
    )


def stored(docs):
    path = f"{create_scratch_folder(docs.sparkSession)}/shards"
    return TokenStore.write(docs, path, tokenizer(), end_id=0).documents()


def extracted(docs):
    column_mapping = {"doc_id": "page_id", "text": "html", "source": "url"}
    return extract_main_text(docs.withColumnsRenamed(column_mapping)).withColumnRenamed(
        "page_id", "doc_id"
    )


REPORTS = {
    "quality": quality_report,
    "packing": lambda docs: pack_documents(docs, tokenizer()),
    "language": languages,
    "token counts": lambda docs: count_tokens(docs, tokenizer(), 300, 100),
    "near duplicates": near_duplicate_classes,
    "secrets": scan_secrets,
    "contamination": lambda docs: contamination_report(docs, make_benchmark(docs)),
    "main text": extracted,
    "token store": stored,
    "substrings": remove_repeated_passages,
}
FILTERS = {
    "quality": keep_good_documents,
    "near duplicates": drop_near_duplicates,
    "contamination": lambda docs: drop_contaminated(docs, make_benchmark(docs)),
    "secrets": redact_secrets,
}


def with_conflicting_columns(docs):
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


@pytest.mark.parametrize("name", REPORTS)
def test_report_has_one_row_per_input_row(spark, name):
    null_rows = [(None, None, None, None)] * 2
    duplicate_rows = [
        (None, prose(1)),
        (1, prose(2)),
        (1, prose(2)),
        (1, prose(3)),
        (2, None),
        (3, ""),
    ]

    def make_report_task(rows):
        return lambda: collect_sorted_rows(
            REPORTS[name](with_conflicting_columns(documents(spark, rows))), "doc_id"
        )

    tables = [[], null_rows, duplicate_rows]
    assert run_concurrently(spark, *map(make_report_task, tables)) == [
        [row[:1] for row in t] for t in tables
    ]


@pytest.mark.parametrize("name", FILTERS)
def test_filter_preserves_schema_and_clean_rows(spark, name):
    def is_unchanged(rows):
        docs = with_conflicting_columns(documents(spark, rows))
        filtered_df = FILTERS[name](docs)
        return filtered_df.dtypes == docs.dtypes and collect_sorted_rows(
            filtered_df, "*"
        ) == collect_sorted_rows(docs, "*")

    clean_rows = [(None, prose(1)), (1, prose(2), "en"), (1, prose(3), None, "web")]
    assert all(
        run_concurrently(
            spark, lambda: is_unchanged([]), lambda: is_unchanged(clean_rows)
        )
    )
