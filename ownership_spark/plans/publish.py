"""Bulk publication: companies, officers and relationships to one statement table.

Plan shape: three scans with column pruning; one copy-removal aggregation per
table, whose canonical rows are written once for all uses; broadcast joins to the fixed place and scheme dimensions; one
aggregation on ``record_id`` (reduced map-side) that finds the row of the first
entity or person per record; and a union of the statement frames.  Only keys and
row numbers pass through that shuffle: statements are built where their rows lie.

:class:`Publication` holds the frames of one run so that reports built on the
same inputs (summaries, quality checks, graph jobs) share them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ownership_spark.config import FIXED_CONFIG, PublicationConfig
from ownership_spark.functions.ids import company_key, statement_id
from ownership_spark.functions.places import nationality_lookup
from ownership_spark.operators import statements as st
from ownership_spark.operators.bitmaps import bitmap, with_membership
from ownership_spark.operators.dedup import ORDER, first_seen
from ownership_spark.operators.prune import prune_json
from ownership_spark.operators.ingest import (
    canonical_companies,
    canonical_officers,
    canonical_relationships,
    rejected_rows,
)
from ownership_spark.session import written
from ownership_spark.sources.csv_files import read_exports
from ownership_spark.sources.tables import EXPORT_TABLES, read_table

PHASES = {1: "companies", 2: "officers", 3: "relationships"}

FLAT_COLUMNS = ("statement_id", "record_id", "record_type", "declaration_subject", "subject", "interested_party")


def union_all(frames: list[DataFrame | None]) -> DataFrame | None:
    frames = [f for f in frames if f is not None]
    return reduce(DataFrame.unionByName, frames) if frames else None


def _numbered(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once, each with a number of its own, ``row_id``."""
    return written(rows.withColumn("row_id", F.monotonically_increasing_id()), name)


def _place(phase: Column | int, slot: Column | int) -> Column:
    """One number for each row of each input table and each slot of the row; neighbours stay neighbours."""
    phase, slot = (c if isinstance(c, Column) else F.lit(c) for c in (phase, slot))
    return F.col("row_id") + F.shiftleft((phase * 2 + slot).cast("long"), 58)


class Publication:
    """The statement frames of one publication run over any subset of the three export tables."""

    def __init__(
        self,
        spark: SparkSession,
        companies: DataFrame | None = None,
        officers: DataFrame | None = None,
        relationships: DataFrame | None = None,
        cfg: PublicationConfig = FIXED_CONFIG,
        single_phase: bool = False,
        dated: bool = False,
    ):
        """``single_phase`` orders first-seen by source order alone instead of by input table first;
        ``dated`` puts the delivery date in ``file_name`` ahead of the input table."""
        if companies is None and officers is None and relationships is None:
            raise ValueError("a publication needs at least one input table")
        self.spark = spark
        self.cfg = cfg
        self.single_phase = single_phase
        self.dated = dated
        self.raw = {"companies": companies, "officers": officers, "relationships": relationships}

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        tables: tuple[str, ...] = EXPORT_TABLES,
        cfg: PublicationConfig = FIXED_CONFIG,
    ) -> "Publication":
        """The publication of the tables that are in ``folder`` now."""
        return cls(spark, cfg=cfg, **{t: read_table(spark, folder, t) for t in tables})

    @classmethod
    def from_csv(cls, spark: SparkSession, cfg: PublicationConfig = FIXED_CONFIG, **paths: list[str] | str) -> "Publication":
        """The publication of delivered CSV files: paths or folders for any of companies, officers and relationships."""
        return cls(spark, cfg=cfg, **{table: read_exports(spark, files) for table, files in paths.items()})

    # ---------------------------------------------------------- inputs, each written once: copies are removed in one shuffle

    @cached_property
    def rejected(self) -> DataFrame:
        """``source, file_name, line_no, reason`` of every quarantined row."""
        parts = [rejected_rows(df, name) for name, df in self.raw.items() if df is not None]
        return union_all(parts)

    @cached_property
    def companies(self) -> DataFrame | None:
        raw = self.raw["companies"]
        return None if raw is None else _numbered(canonical_companies(raw), "companies")

    @cached_property
    def officers(self) -> DataFrame | None:
        raw = self.raw["officers"]
        return None if raw is None else _numbered(canonical_officers(raw), "officers")

    @cached_property
    def relationships(self) -> DataFrame | None:
        raw = self.raw["relationships"]
        return None if raw is None else _numbered(canonical_relationships(raw), "relationships")

    # ---------------------------------------------------------- rows per source

    @cached_property
    def company_rows(self) -> DataFrame | None:
        return None if self.companies is None else st.company_rows(self.spark, self.companies, self.cfg)

    @cached_property
    def officer_rows(self) -> DataFrame | None:
        """Officers with keys, interest, branch and every party-statement part."""
        if self.officers is None:
            return None
        nat = nationality_lookup(self.spark, self.officers.select("nationality"))
        return st.party_rows(self.spark, self.officers, self.cfg, nat)

    @cached_property
    def relationship_rows(self) -> DataFrame | None:
        if self.relationships is None:
            return None
        return st.relationship_rows(self.spark, self.relationships, self.cfg)

    @cached_property
    def stub_rows(self) -> DataFrame | None:
        if self.relationship_rows is None:
            return None
        return st.stub_rows(self.spark, self.relationship_rows, self.cfg)

    # ---------------------------------------------------------- statement frames

    @cached_property
    def candidates(self) -> DataFrame:
        """Entity and person statements before first-seen deduplication."""
        return self._party_frames(lambda rows, phase, slot: rows)

    def _party_frames(self, chosen: Callable[[DataFrame, int, Column | int], DataFrame]) -> DataFrame:
        """Entity and person statements of the rows that ``chosen`` leaves of a table, given its phase and slot."""
        frames = []
        if self.company_rows is not None:
            frames.append(st.company_frame(chosen(self.company_rows, 1, 0)))
        if self.officer_rows is not None:
            rows = chosen(self.officer_rows, 2, 0)
            frames += [st.person_frame(rows), st.corporate_frame(rows)]
        if self.stub_rows is not None:
            frames.append(st.stub_frame(chosen(self.stub_rows, 3, F.col("slot"))))
        return self._in_phases(union_all(frames))

    def _in_phases(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the ``phase`` by which this publication orders them, given that of their input table."""
        if self.single_phase:
            return rows.withColumn("phase", F.lit(1))
        if self.dated:
            day = F.regexp_extract(F.col("file_name"), r"(\d{8})", 1).cast("int")
            return rows.withColumn("phase", (F.coalesce(day, F.lit(0)) * 10 + F.col("phase")).cast("int"))
        return rows

    @cached_property
    def edges(self) -> DataFrame | None:
        """Appointment and ownership statements, one per accepted row, never deduplicated."""
        frames = []
        if self.appointments is not None:
            frames.append(st.appointment_frame(self.appointments, self.cfg))
        if self.relationship_rows is not None:
            frames.append(st.ownership_frame(self.relationship_rows, self.cfg))
        return union_all(frames)

    @cached_property
    def kept(self) -> DataFrame | None:
        """The first entity or person statement per record id; statements are not shuffled to find it."""
        return self._statements_of(first_seen(self._places()))

    def kept_beyond(self, ledger: DataFrame) -> DataFrame:
        """``kept`` without the records whose ``record_id`` is in ``ledger``."""
        return self._statements_of(first_seen(self._places()).join(ledger.select("record_id"), "record_id", "left_anti"))

    def _places(self) -> DataFrame:
        return self.sightings.select(*ORDER, "record_id", "place")

    def _statements_of(self, records: DataFrame) -> DataFrame:
        """The entity and person statements of the rows at the given places."""
        places = bitmap(records.select(F.col("place").alias("number")), "first-rows")
        kept = self._party_frames(lambda rows, phase, slot: with_membership(rows, _place(phase, slot), places, "_kept").where("_kept"))
        # Only now are statement ids worked out: the rows left out need none.
        return kept.withColumn("statement_id", statement_id(self.cfg, F.col("record_id")))

    def records(self, *columns: Column | str) -> DataFrame:
        """``record_id`` and the given columns of ``sightings`` for each row of ``kept``, without building statements."""
        return first_seen(self.sightings.select(*ORDER, "record_id", *columns)).drop(*ORDER)

    @cached_property
    def statements(self) -> DataFrame:
        """Every published statement in the statement-frame schema."""
        return union_all([self.kept, self.edges])

    @cached_property
    def appointments(self) -> DataFrame | None:
        """Officers with keys, branch and interest, without the parts of their own statements."""
        return None if self.officers is None else st.officer_rows(self.spark, self.officers, self.cfg)

    @cached_property
    def sightings(self) -> DataFrame:
        """``record_id, record_type, name`` and place of every entity and person in the input, without their statements."""
        entity, order = F.lit("entity").alias("record_type"), ["file_name", "line_no"]
        frames = []
        if self.companies is not None:
            key = company_key(self.cfg, F.col("jurisdiction_code"), F.col("company_number"))
            frames.append(self.companies.select(F.lit(1).alias("phase"), *order, F.lit(0).alias("slot"), _place(1, 0).alias("place"), key.alias("record_id"), entity, "name"))
        if self.appointments is not None:
            person = F.col("branch") == "person"
            kind, name = F.when(person, "person").otherwise("entity"), F.when(person, F.col("full_name")).otherwise(F.coalesce("full_name", F.lit("")))
            frames.append(self.appointments.select(F.lit(2).alias("phase"), *order, F.lit(0).alias("slot"), _place(2, 0).alias("place"), F.col("party_record_id").alias("record_id"), kind.alias("record_type"), name.alias("name")))
        if self.relationship_rows is not None:
            end = lambda slot, e: F.struct(F.lit(slot).alias("slot"), _place(3, slot).alias("place"), F.col(f"{e}_record_id").alias("record_id"), entity, F.coalesce(f"{e}_name", F.lit("")).alias("name"))
            frames.append(self.relationship_rows.select(F.lit(3).alias("phase"), *order, F.inline(F.array(end(0, "subject"), end(1, "object")))))
        return self._in_phases(union_all(frames))

    @cached_property
    def parties(self) -> DataFrame:
        """``record_id, record_type, name`` of each published entity and person; a person without a name has none.

        The records are those of ``kept``, found without building their statements.
        """
        return first_seen(self.sightings).drop(*ORDER, "place")

    @cached_property
    def interests(self) -> DataFrame | None:
        """Every interest in a relationship statement: ``subject, interested_party, interest_type, share, start_date, end_date``.

        ``share`` is the exact or the greatest share stated.  The table is written
        once: classified positions are then not worked out again for each use.
        """
        frames = []
        if self.appointments is not None:
            ends = [F.col("company_record_id").alias("subject"), F.col("party_record_id").alias("interested_party")]
            dates = [F.col(f"{d}_iso").alias(d) for d in ("start_date", "end_date")]
            frames.append(self.appointments.select(*ends, "interest_type", F.lit(None).cast("double").alias("share"), *dates))
        if self.relationship_rows is not None:
            rows = self.relationship_rows.select("subject_record_id", "object_record_id", F.explode("interests").alias("i"))
            frames.append(rows.select(
                F.col("subject_record_id").alias("subject"), F.col("object_record_id").alias("interested_party"), F.col("i.type").alias("interest_type"),
                F.greatest("i.share.exact", "i.share.maximum").alias("share"), F.col("i.startDate").alias("start_date"), F.col("i.endDate").alias("end_date"),
            ))
        return written(union_all(frames), "interests") if frames else None

    def write_once(self) -> "Publication":
        """Writes the statements beside the checkpoints, so that several reports on them build them only once."""
        self.candidates = self.kept = written(self.kept, "parties")
        if self.edges is not None:
            self.edges = written(self.edges, "relationships")
        return self

    def flat(self) -> DataFrame:
        """The reporting columns of the published statements."""
        return self.statements.select(*FLAT_COLUMNS)

    @cached_property
    def nested_statements(self) -> DataFrame:
        """``statement_id``, ``record_id``, ``record_type`` and the full BODS ``statement`` struct."""
        return self.statements.select(
            "statement_id", "record_id", "record_type", st.nested_statement(self.cfg).alias("statement")
        )

    def nested(self) -> DataFrame:
        return self.nested_statements

    @cached_property
    def pruned(self) -> DataFrame:
        """The nested statements plus ``json`` (pruned statement text) and ``empty_paths``."""
        return prune_json(self.nested_statements, "statement")
