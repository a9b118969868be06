"""Document, search and question-answering queries over a data directory's reports and questions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carelake.questions.reading import QUESTION_FILTERS
from carelake.retrieval import answers, context, documents, evaluation, store, vectors
from carelake.retrieval.embedders import hashed_words, word_counts
from carelake.session import run_concurrently
from carelake.sources.tables import read_table
from carelake.storage.lake import Lake
from carelake.warehouse.build import write_mart
from carelake.warehouse.models import Models


def report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each adverse-event report as a text document with metadata."""
    return documents.build_report_documents(
        Models.in_folder(spark, data_dir).fct_adverse_events
    )


def embedding_cost_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the token count and cost of embedding all reports, reading only their IDs."""
    report_ids = read_table(spark, data_dir, "raw_reports").select("primaryid")
    return documents.estimate_embedding_cost(
        report_ids.filter("primaryid != ''").distinct()
    )


def build_vector_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each report's text, metadata and hashed word vector, and return the stored rows."""
    return store.VectorStore(Lake.scratch(spark)).build(
        report_documents(spark, data_dir)
    )


def similar_reports(
    spark: SparkSession, data_dir: str, filters: Sequence[str] = ()
) -> DataFrame:
    """Return the top five reports for each question by word-count similarity."""
    embedder = word_counts()
    embedded = embedder.embed(report_documents(spark, data_dir))
    return store.find_similar_reports(
        _read_questions(spark, data_dir), embedded, embedder, filters=filters
    )


def similar_reports_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five reports for each question, filtered by its year, quarter and country."""
    return similar_reports(spark, data_dir, QUESTION_FILTERS)


def retrieve_cited_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a context with citations and a prompt from each question's top five reports."""
    vector_store = store.VectorStore(Lake.scratch(spark), word_counts())
    vector_store.build(report_documents(spark, data_dir))
    return context.build_cited_context(vector_store, _read_questions(spark, data_dir))


def answer_report_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each question in prose, citing the retrieved reports that support the answer."""
    lake = Lake.scratch(spark)
    events = _materialize_events(lake, data_dir)
    vector_store = store.VectorStore(lake, word_counts())
    vector_store.build(documents.build_report_documents(events))
    return answers.answer_questions(
        vector_store, events, _read_questions(spark, data_dir)
    )


def retrieval_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each embedder's precision: the fraction of retrieved reports that are relevant."""
    lake = Lake.scratch(spark)
    events = _materialize_events(lake, data_dir)
    stores = [
        store.VectorStore(lake, word_counts(), "word_counts"),
        store.VectorStore(lake, hashed_words(), "hashed_words"),
    ]
    run_concurrently(
        spark, lambda s: s.build(documents.build_report_documents(events)), stores
    )
    return evaluation.compute_retrieval_precision(stores, events)


def approx_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each valid vector."""
    valid_vectors = vectors.filter_valid_vectors(
        read_table(spark, data_dir, "embeddings")
    )
    return vectors.find_approx_neighbours(valid_vectors)


def _materialize_events(lake: Lake, data_dir: str) -> DataFrame:
    events = Models.in_folder(lake.spark, data_dir).fct_adverse_events
    return write_mart(lake, "fct_adverse_events", events)


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "analyst_questions")
