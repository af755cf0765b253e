"""Declared schema of the eight field-sales tables and their constraints.

One registry drives typed reads, the integrity checks and the loader, so a
constraint is stated once. Keys are 64-bit integers; real keys are never 0,
which lets the enrichment step use 0 for "missing".
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
TEXT = T.StringType()
DATE = T.DateType()
MONEY = T.DecimalType(15, 2)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """A raw table as delivered and the target it loads into."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    primary_key: str | None = None
    foreign_keys: tuple[ForeignKey, ...] = ()
    required: tuple[str, ...] = ()
    text_limits: tuple[tuple[str, int], ...] = ()
    # Decimal columns whose declared precision is narrower than the delivered one:
    # (column, declared type, exclusive magnitude bound).
    narrowed: tuple[tuple[str, T.DecimalType, int], ...] = ()
    target: str | None = None
    # A key the target assigns on load (auto-increment); absent from the raw table.
    generated_key: str | None = None
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def schema(self) -> T.StructType:
        """Schema of the raw table as delivered."""
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def target_name(self) -> str:
        return self.target or self.name

    @property
    def target_schema(self) -> T.StructType:
        """Schema of the loaded target: narrowed decimals and the generated key."""
        narrowed = {c: t for c, t, _ in self.narrowed}
        fields = [T.StructField(c, narrowed.get(c, t), True) for c, t in self.columns]
        if self.generated_key:
            fields.insert(0, T.StructField(self.generated_key, LONG, True))
        return T.StructType(fields)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


PRODUCTS = TableSpec(
    "products",
    (("product_id", LONG), ("product_name", TEXT), ("therapeutic_area", TEXT), ("launch_date", DATE)),
    primary_key="product_id",
    required=("product_name",),
    text_limits=(("product_name", 100), ("therapeutic_area", 100)),
)

TERRITORIES = TableSpec(
    "territories",
    (
        ("territory_id", LONG),
        ("territory_name", TEXT),
        ("geographic_area", TEXT),
        ("total_population", INT),
        ("target_patient_population", INT),
        ("potential_revenue", MONEY),
    ),
    primary_key="territory_id",
    required=("territory_name",),
    text_limits=(("territory_name", 100), ("geographic_area", 100)),
)

SALES_REPS = TableSpec(
    "sales_reps",
    (("sales_rep_id", LONG), ("rep_name", TEXT), ("region_assigned", TEXT)),
    primary_key="sales_rep_id",
    required=("rep_name",),
    text_limits=(("rep_name", 100), ("region_assigned", 100)),
)

HCPS = TableSpec(
    "hcps",
    (
        ("hcp_id", LONG),
        ("hcp_name", TEXT),
        ("specialty", TEXT),
        ("clinic_location_city", TEXT),
        ("clinic_location_state", TEXT),
        ("primary_territory_id", LONG),
    ),
    primary_key="hcp_id",
    foreign_keys=(ForeignKey("primary_territory_id", "territories", "territory_id"),),
    required=("hcp_name",),
    text_limits=(
        ("hcp_name", 100),
        ("specialty", 100),
        ("clinic_location_city", 100),
        ("clinic_location_state", 100),
    ),
)

SALES_DATA = TableSpec(
    "sales_data",
    (
        ("sale_id", LONG),
        ("product_id", LONG),
        ("sales_rep_id", LONG),
        ("territory_id", LONG),
        ("hcp_id", LONG),
        ("sale_amount", MONEY),
        ("sale_date", DATE),
    ),
    primary_key="sale_id",
    foreign_keys=(
        ForeignKey("product_id", "products", "product_id"),
        ForeignKey("sales_rep_id", "sales_reps", "sales_rep_id"),
        ForeignKey("territory_id", "territories", "territory_id"),
        ForeignKey("hcp_id", "hcps", "hcp_id"),
    ),
    required=("sale_amount", "sale_date"),
)

HCP_INTERACTIONS = TableSpec(
    "hcp_interactions",
    (
        ("interaction_id", LONG),
        ("hcp_id", LONG),
        ("sales_rep_id", LONG),
        ("interaction_date", DATE),
        ("interaction_type", TEXT),
        ("duration_minutes", INT),
    ),
    primary_key="interaction_id",
    foreign_keys=(
        ForeignKey("hcp_id", "hcps", "hcp_id"),
        ForeignKey("sales_rep_id", "sales_reps", "sales_rep_id"),
    ),
    text_limits=(("interaction_type", 50),),
)

PATIENT_SEGMENTS = TableSpec(
    "patient_segments",
    (
        ("patient_segment_id", LONG),
        ("territory_id", LONG),
        ("disease_area", TEXT),
        ("disease_stage", TEXT),
        ("patient_count", INT),
        ("average_treatment_cost", MONEY),
    ),
    primary_key="patient_segment_id",
    foreign_keys=(ForeignKey("territory_id", "territories", "territory_id"),),
    text_limits=(("disease_area", 100), ("disease_stage", 50)),
    target="patient_demographics",
)

JOURNEY_MILESTONES = TableSpec(
    "journey_milestones",
    (
        ("patient_segment_id", LONG),
        ("milestone_type", TEXT),
        ("average_days_to_milestone", INT),
        ("impact_on_sales_potential", T.DecimalType(7, 2)),
    ),
    foreign_keys=(ForeignKey("patient_segment_id", "patient_segments", "patient_segment_id"),),
    text_limits=(("milestone_type", 100),),
    narrowed=(("impact_on_sales_potential", T.DecimalType(5, 2), 1000),),
    target="patient_journey_milestones",
    generated_key="milestone_id",
)

# Parents before children: the order in which tables load.
TABLES: tuple[TableSpec, ...] = (
    PRODUCTS,
    TERRITORIES,
    SALES_REPS,
    HCPS,
    SALES_DATA,
    HCP_INTERACTIONS,
    PATIENT_SEGMENTS,
    JOURNEY_MILESTONES,
)

SPECS: dict[str, TableSpec] = {t.name: t for t in TABLES}


def spec(name: str) -> TableSpec:
    try:
        return SPECS[name]
    except KeyError:
        raise KeyError(f"unknown table {name!r}; known: {', '.join(SPECS)}") from None


def primary_key_of(name: str) -> str:
    """Key column of a table, by raw or target name."""
    for t in TABLES:
        if name in (t.name, t.target_name):
            return t.primary_key or t.generated_key
    raise KeyError(name)
