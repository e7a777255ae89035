"""Specs for the three tables of the customer database."""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tarn.spec import TableSpec

CUSTOMER = TableSpec(
    name="customer",
    schema=StructType()
    .add("customerid", LongType())
    .add("territoryid", IntegerType())
    .add("accountnumber", StringType())
    .add("customertype", StringType())
    .add("rowguid", BinaryType())
    .add("modifieddate", TimestampNTZType()),
    keys=("customerid",),
    version="modifieddate",
    partition="territoryid",
)

CUSTOMER_ADDRESS = TableSpec(
    name="customeraddress",
    schema=StructType()
    .add("customerid", LongType())
    .add("addressid", LongType())
    .add("addresstypeid", IntegerType())
    .add("rowguid", BinaryType())
    .add("modifieddate", TimestampNTZType()),
    keys=("customerid", "addressid"),
    version="modifieddate",
    partition="addresstypeid",
)

ADDRESS = TableSpec(
    name="address",
    schema=StructType()
    .add("addressid", LongType())
    .add("addressline1", StringType())
    .add("addressline2", StringType())
    .add("city", StringType())
    .add("stateprovinceid", IntegerType())
    .add("postalcode", StringType())
    .add("rowguid", BinaryType())
    .add("modifieddate", TimestampNTZType()),
    keys=("addressid",),
    version="modifieddate",
    partition="stateprovinceid",
)

# All tables, in load order.
TABLES = (CUSTOMER, CUSTOMER_ADDRESS, ADDRESS)

# The location columns of an address, excluding its key and audit columns.
ADDRESS_FIELDS = (
    "addressline1",
    "addressline2",
    "city",
    "stateprovinceid",
    "postalcode",
)

ROWGUID_BYTES = 16
