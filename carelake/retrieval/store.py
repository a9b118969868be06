"""Vector store and similarity search for report documents."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from carelake.functions.word_counts import WORD_CHARACTERS
from carelake.operators.nearest import exact_nearest
from carelake.retrieval.documents import estimate_embedding_cost
from carelake.retrieval.embedders import Embedder, hashed_words
from carelake.storage.lake import Lake

log = logging.getLogger(__name__)

HITS_PER_QUESTION = 5


class VectorStore:
    """A table of documents with their metadata and embeddings."""

    def __init__(
        self, lake: Lake, embedder: Embedder | None = None, name: str = "report_vectors"
    ):
        self.embedder = embedder or hashed_words()
        self.table = lake.table("retrieval", name)

    def is_built(self) -> bool:
        """Return whether a complete, non-empty store has been built with this embedder."""
        return any(
            b.label == self.embedder.name and b.row_count for b in self.table.batches()
        )

    def build(self, documents: DataFrame, force: bool = False) -> DataFrame:
        """Embed and write the documents, then return the stored table.

        An already built store is reused unless ``force`` is set. Most report texts are duplicates,
        so rows are clustered by text. Each distinct text is then embedded, and later compared with
        a question, roughly once instead of once per report.
        """
        if force or not self.is_built():
            clustered = documents.hint("rebalance", "text").sortWithinPartitions(
                xxhash64("text")
            )
            self.table.replace(self.embedder.embed(clustered), label=self.embedder.name)
            log.info(
                "Embedded the reports: %s",
                estimate_embedding_cost(self.read()).first().asDict(),
            )
        return self.read()

    def read(self) -> DataFrame:
        if not self.table.holds(self.embedder.name):
            raise FileNotFoundError(
                f"{self.table.path} was not built with {self.embedder.name}"
            )
        return self.table.read()

    def search(
        self,
        questions: DataFrame,
        k: int = HITS_PER_QUESTION,
        filters: Sequence[str] = (),
    ) -> DataFrame:
        """Run ``find_similar_reports`` against the stored documents."""
        return find_similar_reports(questions, self.read(), self.embedder, k, filters)


def find_similar_reports(
    questions: DataFrame,
    embedded_docs: DataFrame,
    embedder: Embedder,
    k: int = HITS_PER_QUESTION,
    filters: Sequence[str] = (),
) -> DataFrame:
    """Return the ``k`` nearest documents per question using exact search.

    The output columns are ``(question_id, position, report_id, distance)``. If a question sets a
    column listed in ``filters``, only documents with that value are candidates. Questions that
    contain no words return no hits.
    """
    searchable = questions.filter(col("question").rlike(f"[{WORD_CHARACTERS}]"))
    queries = embedder.embed(
        searchable.withColumnRenamed("question", "text")
    ).withColumnsRenamed({"question_id": "query_id", embedder.column: "vector"})
    items = embedded_docs.withColumnsRenamed(
        {"report_id": "item_id", embedder.column: "vector"}
    )
    hits = exact_nearest(queries, items, embedder.metric, k, filters)
    return hits.toDF("question_id", "position", "report_id", "distance")
