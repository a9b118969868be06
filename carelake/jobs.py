"""Platform jobs that run against a lake that persists between runs.

A scheduler can call these methods directly, and each is also a ``python -m carelake`` command.
They are listed in dependency order.
"""

from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from carelake.assistant import Assistant
from carelake.ingest import bulk_loads, folders, full_loads, reactions
from carelake.ingest.lineage import loaded_since
from carelake.ingest.raw_tables import LoadSummary
from carelake.ml import anomalies, labels, scoring, training
from carelake.ml.features import FeatureTable
from carelake.ml.readmission_model import TrainingSettings
from carelake.plans.registry import discover_queries
from carelake.quality.data_tests import DataTestResult, run_data_tests
from carelake.quality.profile import validate_raw_tables
from carelake.reporting.analyst_sql import (
    MAX_ROWS,
    register_reporting_views,
    run_analyst_query,
)
from carelake.retrieval.documents import estimate_embedding_cost, build_report_documents
from carelake.retrieval.semantic import create_sentence_embedder
from carelake.retrieval.store import VectorStore
from carelake.schemas import INPUT_SCHEMAS, RAW_LAYOUTS, RAW_PATIENTS
from carelake.session import create_local_dataframe
from carelake.sources import files
from carelake.sources.large_csv import LargeCsv
from carelake.sources.tables import RawTables, read_table, stream_table
from carelake.storage.lake import Lake
from carelake.streaming import patients, payments, reports
from carelake.warehouse.build import Warehouse
from carelake.warehouse.marts import STUDY_DATE, get_study_date
from carelake.warehouse.models import MARTS, MODEL_NAMES, Models
from carelake.warehouse.refresh import refresh_from_landing
from carelake.warehouse.repeats import current_payments


@dataclass(frozen=True)
class Jobs:
    """Jobs that read source data from ``data_dir`` and write their results to ``lake``.

    If ``raw_in_data`` is set, raw tables are read from the data folder instead of the lake.
    Streaming sources always read from the data folder.
    """

    lake: Lake
    data_dir: str
    raw_in_data: bool = False

    def load_payments(self) -> LoadSummary:
        """Overwrite the raw payments table with the exports listed in the dataset catalog."""
        exports = files.select_export_files(self._read("payment_exports"))
        return full_loads.load_payments(
            self.lake, self._read("dataset_catalog"), exports
        )

    def load_reports(self, quarter: str) -> LoadSummary:
        """Overwrite the raw reports table with one quarter (e.g. 2024q4) from the API pages."""
        pages = files.select_page_files(self._read("report_pages"))
        return full_loads.load_reports(self.lake, pages, quarter)

    def load_patients(self) -> dict[str, LoadSummary]:
        """Overwrite the raw patients and conditions tables with the landed files."""
        landed_files = self._read("landed_csv")
        sources = (
            files.select_landed_files(landed_files, folder)
            for folder in ("patients", "conditions")
        )
        return full_loads.load_patients_and_conditions(self.lake, *sources)

    def load_csv(
        self,
        table: str,
        path: str,
        encoding: str = "UTF-8",
        by_position: bool = False,
        one_line_records: bool = False,
    ) -> LoadSummary:
        """Overwrite a raw table (e.g. raw_payments) from a CSV file or folder of any size.

        Set ``one_line_records`` if there are no multiline records, so files can be split across tasks.
        """
        layout = {layout.name: layout for layout in RAW_LAYOUTS}[table]
        csv = LargeCsv(
            self.lake.spark, path, encoding, has_quoted_line_breaks=not one_line_records
        )
        records = (
            csv.records_by_position(layout)
            if by_position
            else csv.records_by_name(layout)
        )
        return full_loads.replace_raw_table(self.lake, layout, records)

    def daily_ingest(self, run_date: date) -> DataFrame:
        """Land and append the payment and report files that have arrived by ``run_date``."""
        landed_files = files.select_landed_files(self._read("landed_csv"))
        return bulk_loads.daily_ingest(self.lake, landed_files, run_date)

    def append_exports(self, folder: str) -> DataFrame:
        """Append new payment CSV files of any size from a folder and return per-file results."""
        return folders.append_exports(self.lake, folder)

    def refresh(self, landing_folder: str) -> DataTestResult:
        """Load new files from a landing folder, then rebuild and test the downstream models."""
        return refresh_from_landing(Warehouse(self.lake), landing_folder).data_tests

    def load_reactions(self) -> DataFrame:
        """Append each new batch of drug reactions as a version and return the table history."""
        return reactions.load_reactions(
            self.lake, self._read("reaction_batches")
        ).history()

    def read_reactions(self, as_of: datetime) -> DataFrame:
        """Read the drug reactions table with its data and schema as of a UTC timestamp."""
        return reactions.reaction_table(self.lake).read_as_of_time(as_of)

    def validate(self) -> DataFrame:
        """Profile the raw tables, save the results to the lake and return row and null counts."""
        return validate_raw_tables(self._raw(), self.lake)["row_and_null_counts"]

    def build(self, study_date: date = STUDY_DATE) -> DataFrame:
        """Rebuild the staging views, the marts and the reporting views."""
        warehouse = Warehouse(self.lake)
        warehouse.build(self._raw(), study_date)
        return warehouse.row_counts()

    def check(self) -> DataTestResult:
        """Run the data tests on staging and the materialized marts; fail if any test fails."""
        models = Models(self._raw())
        return run_data_tests(
            {name: models[name] for name in MODEL_NAMES} | self._marts()
        )

    def merge_payments(self, since: datetime) -> DataFrame:
        """Upsert payments loaded since a UTC timestamp into the deduplicated payments table."""
        table = current_payments(self.lake)
        table.merge(self._new_payments(since))
        return table.read()

    def sql(self, query: str, max_rows: int = MAX_ROWS) -> DataFrame:
        """Run one read-only query on the reporting views."""
        register_reporting_views(self._marts())
        return run_analyst_query(self.lake.spark, query, max_rows)

    def train(self, proxy_labels: bool = False, trees: int = 100) -> DataFrame:
        """Rebuild the patient features, then train, save and log the readmission model."""
        features = FeatureTable(self.lake)
        settings = TrainingSettings(n_estimators=trees)
        risk_table = self.lake.table("marts", "mart_patient_risk")
        features.build(risk_table.read(), get_study_date(risk_table))
        if proxy_labels:
            labels_df = labels.generate_proxy_labels(features.read())
            label_type = "proxy"
        else:
            labels_df = self._read("readmission_labels")
            label_type = "recorded"
        training.train_readmission(self.lake, labels_df, label_type, settings)
        return training.get_latest_run_summary(self.lake)

    def refresh_features(self, since: datetime) -> DataFrame:
        """Recompute features for patients with conditions loaded since a UTC timestamp."""
        models = Models(self._raw())
        features = FeatureTable(self.lake)
        conditions = models.stg_conditions
        features.refresh(
            models.stg_patients, conditions, conditions.filter(loaded_since(since))
        )
        return features.read()

    def score(self) -> DataFrame:
        """Score or reject each scoring request using the latest readmission model."""
        requests = scoring.deduplicate_requests(self._read("scoring_requests"))
        return scoring.score_requests(training.load_current_model(self.lake), requests)

    def detect_anomalies(
        self, flagged_share: float = anomalies.FLAGGED_FRACTION
    ) -> DataFrame:
        """Fit the payment anomaly model, save all scores and return the most anomalous payments."""
        payment_facts = self._marts()["fct_provider_payments"]
        return anomalies.detect_payment_anomalies(
            self.lake, payment_facts, flagged_share
        ).most_unusual

    def score_payments(self, since: datetime) -> DataFrame:
        """Score payments loaded since a UTC timestamp with the latest anomaly model."""
        return anomalies.load_current_model(self.lake).score(self._new_payments(since))

    def embed(self, force: bool = False, sentence_model: str = "") -> DataFrame:
        """Embed the reports for search, unless already embedded, and return the estimated cost.

        Uses lexical embeddings by default, or the pretrained model in the ``sentence_model`` folder.
        """
        documents = build_report_documents(self._marts()["fct_adverse_events"])
        return estimate_embedding_cost(
            self._vector_store(sentence_model).build(documents, force)
        )

    def ask(self, question: str, sentence_model: str = "") -> DataFrame:
        """Answer a question using SQL, vector search over the reports or the readmission model."""
        question_rows = [(1, question, None, None, None)]
        question_df = create_local_dataframe(
            self.lake.spark, question_rows, INPUT_SCHEMAS["analyst_questions"]
        )
        marts = self._marts()
        load_model = partial(training.load_current_model, self.lake)
        register_reporting_views(marts)
        assistant = Assistant(
            self._vector_store(sentence_model), marts["fct_adverse_events"], load_model
        )
        return assistant.answer(question_df)

    def stream_payment_folder(self, folder: str) -> DataFrame:
        """Load new payment CSV files from a folder with exactly-once semantics."""
        return payments.load_payment_folder(self.lake, folder)

    def stream_load_monitor(self) -> DataFrame:
        """Update the daily load metrics from new raw payments."""
        return payments.monitor_payment_loads(self.lake, self._stream("raw_payments"))

    def stream_report_pages(self) -> DataFrame:
        """Ingest new API pages, keeping the first fetched record of each report."""
        pages = files.select_page_files(self._stream("report_pages"))
        return reports.collect_report_pages(self.lake, pages)

    def stream_report_counts(self) -> DataFrame:
        """Update the quarterly report counts from new raw reports."""
        return reports.count_reports_by_quarter(self.lake, self._stream("raw_reports"))

    def stream_patient_risk(self) -> DataFrame:
        """Update each patient's risk tier from new conditions."""
        static_patients = self._raw().read(RAW_PATIENTS)
        return patients.track_patient_risk(
            self.lake, static_patients, self._stream("raw_conditions")
        )

    def stream_answers(self) -> DataFrame:
        """Score new requests with the latest readmission model."""
        model = training.load_current_model(self.lake)
        return patients.score_request_stream(
            self.lake, model, self._stream("scoring_requests")
        )

    def query(self, name: str) -> DataFrame:
        """Run a named query directly on the data folder without modifying the lake."""
        queries = discover_queries()
        if name not in queries:
            raise ValueError(
                f"There is no query {name}. Choose from: {', '.join(queries)}"
            )
        return queries[name](self.lake.spark, self.data_dir)

    def _read(self, table: str) -> DataFrame:
        return read_table(self.lake.spark, self.data_dir, table)

    def _stream(self, table: str) -> DataFrame:
        return stream_table(self.lake.spark, self.data_dir, table)

    def _raw(self) -> RawTables:
        if self.raw_in_data:
            return RawTables.in_folder(self.lake.spark, self.data_dir)
        return RawTables.in_lake(self.lake)

    def _new_payments(self, since: datetime) -> DataFrame:
        return Models(self._raw()).fct_provider_payments.filter(loaded_since(since))

    def _marts(self) -> dict[str, DataFrame]:
        """Return the materialized marts, keyed by name."""
        tables = {name: self.lake.table("marts", name) for name in MARTS}
        if not any(table.batches() for table in tables.values()):
            raise FileNotFoundError(f"No mart has been built in {self.lake.root}")
        return {name: table.read() for name, table in tables.items() if table.batches()}

    def _vector_store(self, sentence_model: str) -> VectorStore:
        encoder = (
            create_sentence_embedder(self.lake.spark, sentence_model)
            if sentence_model
            else None
        )
        return VectorStore(self.lake, encoder)
