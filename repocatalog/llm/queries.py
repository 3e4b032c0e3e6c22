"""Queries that run each corpus operator on the tables in a directory, given `(spark, data_dir)`.

The `sql` directory has DuckDB reference implementations of some queries, which tests compare against.
"""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from repocatalog.functions.sql import Sql
from repocatalog.llm.collocations import mine_collocations, top_collocations
from repocatalog.llm.decontamination import flag_contamination
from repocatalog.llm.language_id import identify_languages, train_profiles
from repocatalog.llm.packing import pack_pieces
from repocatalog.llm.page_archive import read_archive_inventory, archive_pages
from repocatalog.llm.page_outcomes import evaluate_page_outcomes
from repocatalog.llm.pseudonyms import pseudonymize
from repocatalog.llm.quality_classifier import score_documents, train_classifier
from repocatalog.llm.quality_rules import evaluate_quality
from repocatalog.llm.settings import (
    ALIGNED_TOKENIZER_FILES,
    END_ID,
    SEQUENCE_TOKENS,
    get_pseudonym_key,
    get_tokenizer_path,
)
from repocatalog.llm.simhash import find_near_duplicate_groups
from repocatalog.llm.substring_dedup import remove_repeated_passages
from repocatalog.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from repocatalog.llm.token_alignment import align_tokenizers
from repocatalog.llm.tokens import tokenize_pieces
from repocatalog.llm.url_filter import Rule, classify_urls
from repocatalog.llm.words import normalize_whitespace
from repocatalog.runtime.scratch import new_scratch_folder
from repocatalog.sources.tables import read_table, read_tables

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
MIN_QUALITY_SCORE = 0.3
COLLOCATIONS_PER_LANGUAGE = 2000


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, DOCUMENTS))
    fingerprint_hex = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return groups_df.selectExpr("doc_id", fingerprint_hex, "component_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to new WARC archives in scratch space and read back their inventory."""
    archive_dir = new_scratch_folder(spark, "archives")
    archive_pages(read_table(spark, data_dir, PAGES), archive_dir)
    return read_archive_inventory(spark, archive_dir)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and outlier rules."""
    return evaluate_quality(read_table(spark, data_dir, DOCUMENTS))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, with the matched item and match length."""
    return flag_contamination(*read_tables(spark, data_dir, DOCUMENTS, BENCHMARK))


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and replacement counts by PII kind."""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    return pseudonymize(docs, get_pseudonym_key(spark))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the two thirds that are not `held_out`."""
    docs = read_table(spark, data_dir, DOCUMENTS).selectExpr(
        "*", f"{_assign_fold(3)} = 1 AS held_out"
    )
    profiles = train_profiles(docs.filter("NOT held_out"))
    predictions_df = identify_languages(
        docs.select("doc_id", "held_out", "text"), profiles
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that repeat an earlier passage, and hash the remaining text."""
    deduped_df = remove_repeated_passages(read_table(spark, data_dir, DOCUMENTS))
    digest = f"sha2({normalize_whitespace('text')}, 256) AS kept_sha256"
    return deduped_df.selectExpr("doc_id", "n_words", "n_removed", digest)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using `URL_RULES`, falling back to the outcomes of its host's pages."""
    pages = read_table(spark, data_dir, PAGES)
    return classify_urls(pages, URL_RULES, evaluate_page_outcomes(pages))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the labels of the four fifths not `held_out`."""
    docs, labels = read_tables(spark, data_dir, DOCUMENTS, LABELS)
    is_held_out = f"{_assign_fold(5)} = 0"
    train_labels = labels.filter(f"NOT {is_held_out}").selectExpr(
        "doc_id", "quality AS label"
    )
    return score_documents(docs, train_classifier(docs, train_labels)).selectExpr(
        "doc_id",
        f"{is_held_out} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY_SCORE}) AS predicted",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    pieces_df = tokenize_pieces(docs, get_tokenizer_path(), SEQUENCE_TOKENS, END_ID)
    checksums_df = pieces_df.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32")
    return pack_pieces(checksums_df, SEQUENCE_TOKENS)


def best_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-scoring collocations of two to four words for each language."""
    scored_df = mine_collocations(read_table(spark, data_dir, DOCUMENTS))
    return top_collocations(scored_df, COLLOCATIONS_PER_LANGUAGE)


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and score how common the alignments are."""
    tokenizer_paths = (
        get_tokenizer_path(file=file) for file in ALIGNED_TOKENIZER_FILES
    )
    digest = "if(groups = '', '', sha2(groups, 256)) AS groups_sha256"
    docs = read_table(spark, data_dir, DOCUMENTS)
    return align_tokenizers(docs, *tokenizer_paths, details=[digest]).documents


def load_sql(name: str) -> str:
    """Read the named statement from the package's `sql` directory."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def _assign_fold(n_folds: int) -> Sql:
    return f"crc32(string(doc_id)) % {n_folds}"
