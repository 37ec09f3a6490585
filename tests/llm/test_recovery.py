"""Tests that retries are idempotent when tasks fail after producing their output."""

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from codeledger.llm.language_model import score_texts, train_language_model
from codeledger.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import documents, generate_text, tokenizer_file
from tests.support.compare import assert_rows


def scored(docs: DataFrame, folder: str) -> DataFrame:
    train_language_model(docs, folder)
    return score_texts(docs, folder)


def tokenized(docs: DataFrame, folder: str) -> DataFrame:
    write_token_files(
        docs, folder, tokenizer_file("word_bpe_49k.json"), 2, by_word=True
    )
    return read_token_files(docs.sparkSession, folder, with_ids=False)


@pytest.mark.parametrize("job", [scored, tokenized])
def test_file_writes_are_idempotent_on_task_retry(spark, tmp_path, monkeypatch, job):
    docs = documents(spark, [(n, generate_text(n, 80)) for n in range(60)]).coalesce(2)
    expected = job(docs, str(tmp_path / "calm")).collect()
    map_in_arrow = DataFrame.mapInArrow

    def map_with_injected_failure(df: DataFrame, func, schema: str) -> DataFrame:
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a failure made up for the test")

        return map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(DataFrame, "mapInArrow", map_with_injected_failure)
    assert_rows(job(docs, str(tmp_path / "troubled")), expected)
