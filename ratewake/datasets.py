"""Warehouse table definitions: schemas, data quality rules and data contracts."""

from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ratewake.operators.quality import QualityRules
from ratewake.operators.series import DATE_COLUMN

PRODUCT = "ratewake"

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
INSTANT = TimestampType()

BAR_VALUE_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "volume")
INGESTION_COLUMNS = {
    "ingested_at": INSTANT,
    "source_name": TEXT,
    "batch_id": LONG,
    "row_seq": INT,
}


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class Dataset:
    """A governed time series table. ``key`` is the column that identifies a series; ``rules`` apply per series."""

    layer: str
    subject: str
    purpose: str
    schema: StructType
    key: str
    rules: QualityRules
    upstream: tuple["Dataset", ...] = ()
    allows_training: bool = False

    @property
    def name(self) -> str:
        return f"{self.layer}_{self.subject}"

    @property
    def dataset_id(self) -> str:
        return f"{PRODUCT}.{self.subject}_{self.layer}"

    @property
    def asset_key(self) -> str:
        return f"{self.layer}/{self.subject}"

    def contract(self) -> dict[str, Any]:
        """Return this dataset's contract registry record."""
        return {
            "file_name": f"{self.dataset_id}.yaml",
            "dataset_id": self.dataset_id,
            "owner_team": "market-data",
            "business_purpose": self.purpose,
            "refresh_sla": "business_day",
            "quality_class": "standard",
            "retention": "7_years",
            "classification": "internal",
            "source_of_truth": ", ".join(source.dataset_id for source in self.upstream)
            or "landed files",
            "access_policy_hint": "For internal research; not a basis for trading decisions.",
            "layer": self.layer,
            "asset_key": self.asset_key,
            "consumers": ["research"],
            "approved_consumer_class": ["internal_analytics"]
            + ["internal_ml"] * self.allows_training,
            "upstream_dataset_ids": [source.dataset_id for source in self.upstream],
            "physical_location": {
                "catalog_name": PRODUCT,
                "schema_name": self.layer,
                "table_name": self.name,
            },
            "quality_rules": {
                "required_columns": self.schema.names,
                **asdict(self.rules),
            },
            "ai_governance": {
                "ai_use_allowed": self.allows_training,
                "risk_tier": (
                    "limited_risk" if self.allows_training else "not_applicable"
                ),
                "intended_uses": (
                    ["model_training", "model_evaluation"]
                    if self.allows_training
                    else []
                ),
                "prohibited_uses": [
                    "automated_decision_making",
                    "external_distribution",
                ],
                "human_oversight_required": self.allows_training,
                "model_lineage_required": self.allows_training,
            },
            "extra_keys": [],
        }


BRONZE_BARS = Dataset(
    layer="bronze",
    subject="bars",
    purpose="Every valid daily price bar, as it was delivered.",
    schema=columns(
        instrument_id=LONG,
        observation_date=DATE,
        **dict.fromkeys(BAR_VALUE_COLUMNS, DOUBLE),
        **INGESTION_COLUMNS,
    ),
    key="instrument_id",
    rules=QualityRules(
        non_null_columns=(DATE_COLUMN, *BAR_VALUE_COLUMNS), max_gap_days=5
    ),
)

BRONZE_RATES = Dataset(
    layer="bronze",
    subject="rates",
    purpose="Every valid policy-rate observation, as it was delivered.",
    schema=columns(
        feed_id=LONG,
        rate_type=TEXT,
        observation_date=DATE,
        rate_pct=DOUBLE,
        **INGESTION_COLUMNS,
    ),
    key="feed_id",
    rules=QualityRules(non_null_columns=(DATE_COLUMN, "rate_pct"), max_gap_days=180),
)

SILVER_BARS = Dataset(
    layer="silver",
    subject="bars",
    purpose="One bar per instrument and weekday, with its daily return.",
    schema=columns(
        instrument_id=LONG,
        observation_date=DATE,
        **dict.fromkeys(BAR_VALUE_COLUMNS, DOUBLE),
        daily_return=DOUBLE,
    ),
    key="instrument_id",
    rules=QualityRules(
        non_null_columns=(DATE_COLUMN, *BAR_VALUE_COLUMNS),
        min_row_count=2,
        max_gap_days=5,
    ),
    upstream=(BRONZE_BARS,),
)

SILVER_RATES = Dataset(
    layer="silver",
    subject="rates",
    purpose="One main policy rate per feed and date, with its change in basis points.",
    schema=columns(
        feed_id=LONG, observation_date=DATE, rate_pct=DOUBLE, rate_change_bps=DOUBLE
    ),
    key="feed_id",
    rules=QualityRules(non_null_columns=(DATE_COLUMN, "rate_pct"), max_gap_days=180),
    upstream=(BRONZE_RATES,),
)

_GOLD_SCHEMA = columns(
    instrument_id=LONG,
    event_date=DATE,
    rate_change_bps=DOUBLE,
    rate_level_pct=DOUBLE,
    is_rate_hike=BOOLEAN,
    is_rate_cut=BOOLEAN,
    pre_close=DOUBLE,
    return_1d=DOUBLE,
    return_5d=DOUBLE,
    volatility_pre_5d=DOUBLE,
)

GOLD_FEATURES = Dataset(
    layer="gold",
    subject="features",
    purpose="How each instrument's price behaved around every change of its policy rate.",
    schema=_GOLD_SCHEMA,
    key="instrument_id",
    rules=QualityRules(
        non_null_columns=tuple(
            name for name in _GOLD_SCHEMA.names if name != "volatility_pre_5d"
        ),
        min_row_count=10,
        date_column="event_date",
    ),
    upstream=(SILVER_RATES, SILVER_BARS),
    allows_training=True,
)

DATASETS = (BRONZE_BARS, BRONZE_RATES, SILVER_BARS, SILVER_RATES, GOLD_FEATURES)

QUARANTINE_SCHEMA = columns(
    source=TEXT,
    delivery_id=LONG,
    row_seq=INT,
    rejection_reason=TEXT,
    payload=TEXT,
    ingested_at=INSTANT,
)
