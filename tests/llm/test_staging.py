"""Tests for staging table cleanup and for consistent results under task retries."""

import pytest
from pyspark.sql.functions import col

from routebook.folders import Folder
from routebook.llm.language_model import LanguageModelConfig, score_documents
from routebook.llm.minhash_dedup import near_duplicate_documents
from routebook.llm.staging import staged, stage_with_cleanup
from routebook.llm.substring_dedup import remove_repeated_strings
from routebook.scratch import get_scratch_root
from tests.llm.support import index_by_id, edited, random_text
from tests.test_lost_tasks import fail_first_task_attempt


def test_cleanup_keeps_only_final_result(spark):
    scratch_dir = Folder(spark, get_scratch_root(spark))
    existing_names = set(scratch_dir.names())
    result = stage_with_cleanup(lambda: staged(staged(spark.range(5)).filter("id > 1")))
    assert result.count() == 3 and len(set(scratch_dir.names()) - existing_names) == 1


def known_tokens(docs):
    config = LanguageModelConfig(passes=1, symbols=4, broadcast_tokens=10)
    return score_documents(docs, col("doc_id") > 20, config).select("doc_id", "n_known")


@pytest.mark.parametrize(
    "job", [near_duplicate_documents, remove_repeated_strings, known_tokens]
)
def test_task_retries_do_not_change_results(documents, job):
    docs = documents([edited(random_text(n % 7, 150), n, n % 3) for n in range(30)])
    assert index_by_id(job(fail_first_task_attempt(docs))) == index_by_id(job(docs))
