"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.errors import SetupError
from wardcast.llm.decontamination import Decontaminator
from wardcast.llm.documents import in_fold, select_texts
from wardcast.llm.exact_dedup import find_exact_duplicates
from wardcast.llm.jaccard_join import JaccardJoin
from wardcast.llm.language import LanguageIdentifier
from wardcast.llm.language_model import LanguageModel
from wardcast.llm.licenses import scan_licenses
from wardcast.llm.line_dedup import BoilerplateRemover
from wardcast.llm.mixing import Mixer, assign_cyclic_weights
from wardcast.llm.pii.candidates import KINDS
from wardcast.llm.pii.detection import PiiDetector
from wardcast.llm.pii.examples import generate_synthetic_examples
from wardcast.llm.token_counts import count_tokens, load_automaton
from wardcast.sources.tables import read_table


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, folds=4)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, folds=10)
    scores = LanguageModel.fit(docs.filter(~held_out)).score(docs)
    return scores.select(
        "doc_id", held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    return JaccardJoin(width=4, threshold=0.85).groups(
        read_table(spark, data_dir, "documents")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with a digest of the matched item ids."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    report = Decontaminator().scan(docs, items)
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences declared in each document."""
    licenses = scan_licenses(read_table(spark, data_dir, "documents"))
    return licenses.withColumn("licenses", F.array_join("licenses", ","))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained among its byte-identical duplicates."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document's text."""
    return BoilerplateRemover().clean(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 1, 2 and 3, and count the words used from each document."""
    docs = read_table(spark, data_dir, "documents")
    return Mixer().plan(docs, assign_cyclic_weights(docs, (1, 2, 3))).usage()


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count the subword tokens in each document.

    ``vocabulary`` is a file path; it defaults to the 32,000-token model in ``TOKENIZER_DIR``.
    """
    if vocabulary is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise SetupError("Give a vocabulary file, or set TOKENIZER_DIR.")
        vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(
        read_table(spark, data_dir, "documents"), load_automaton(vocabulary)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as kind:start:end.

    The counts and ``base_sha256`` cover only spans confirmed by strict rules. ``spans`` also
    includes those detected by the model.
    """
    docs = read_table(spark, data_dir, "documents")
    spans = PiiDetector.fit(generate_synthetic_examples(spark)).find(docs)
    is_certain = F.col("certain")
    counts = [
        F.count_if(is_certain & (F.col("kind") == kind)).alias(f"n_{kind}")
        for kind in ("email", "ip", "card", "phone")
    ]
    doc_spans = (
        select_texts(docs).select("doc_id").distinct().join(spans, "doc_id", "left")
    )
    return doc_spans.groupBy("doc_id").agg(
        *counts,
        F.sha2(_format_spans(is_certain), 256).alias("base_sha256"),
        _format_spans(is_certain.isNotNull()).alias("spans"),
    )


def _format_spans(condition: Column) -> Column:
    rank = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    span = F.struct(
        rank, "start", F.concat_ws(":", "kind", "start", "end").alias("label")
    )
    return F.array_join(
        F.sort_array(F.collect_list(F.when(condition, span)))["label"], ","
    )


JOBS = {
    job.__name__: job
    for job in (
        identify_languages,
        text_likelihoods,
        near_copies,
        benchmark_overlap,
        document_licenses,
        exact_copies,
        without_boilerplate,
        source_mix,
        token_counts,
        personal_data,
    )
}
