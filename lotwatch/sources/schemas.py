"""The declared schemas of the twelve source tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TEXT = StringType()
NUMBER = DoubleType()
INTEGER = IntegerType()
DATE = DateType()

# Planar coordinates in feet.
POINT = _struct(x=NUMBER, y=NUMBER)

# A multipolygon. Each polygon is a shell followed by its holes, and each ring ends on its first vertex.
SHAPE = ArrayType(ArrayType(ArrayType(POINT)))

SCHEMAS = {
    "parcels": _struct(
        pin14=TEXT,
        pin10=TEXT,
        address=TEXT,
        city=TEXT,
        building_age=INTEGER,
        building_size=NUMBER,
        lot_size=NUMBER,
        property_class=TEXT,
        address_latest=TEXT,
        deleted_at=TimestampNTZType(),
        geom_2025=SHAPE,
    ),
    "assessed_values": _struct(
        pin=TEXT,
        year=INTEGER,
        board_land=NUMBER,
        certified_land=NUMBER,
        mailed_land=NUMBER,
        board_tot=NUMBER,
        certified_tot=NUMBER,
        mailed_tot=NUMBER,
    ),
    "building_characteristics": _struct(
        pin=TEXT,
        year=INTEGER,
        char_yrblt=TEXT,
        char_bldg_sf=TEXT,
        char_land_sf=TEXT,
        char_ext_wall=TEXT,
    ),
    "permits": _struct(
        permit_=TEXT,
        _permit_type=TEXT,
        issue_date=DATE,
        address=TEXT,
        pins_jsonb=TEXT,
        _estimated_cost=NUMBER,
        geom_3435=POINT,
    ),
    "parcel_shapes": _struct(pin14=TEXT, geom=SHAPE),
    "violations": _struct(address=TEXT, violation_date=DATE, violation_status=TEXT),
    "property_sales": _struct(
        pin14=TEXT,
        daterecorded=DATE,
        price_fullconsideration=NUMBER,
        line5_instrumenttype=TEXT,
        sale_filter_ptax_flag=BooleanType(),
    ),
    "vacancy_registry": _struct(pin14=TEXT),
    "tax_sales": _struct(pin14=TEXT, status=TEXT),
    "zoning_districts": _struct(zone_class=TEXT, geom=SHAPE),
    "zoning_lookup": _struct(zone_class=TEXT, far=NUMBER),
    "community_areas": _struct(community=TEXT, geom=SHAPE),
}
