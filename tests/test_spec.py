import json
from dataclasses import replace

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from tarn import TableSpec
from tarn.errors import SchemaError
from tests.support import ITEM, ITEM_DESCRIPTION


def schema_with_column(name):
    return StructType([*ITEM.schema, StructField(name, StringType())])


def test_spec_is_parsed_from_json(spark):
    assert TableSpec.from_json(json.dumps(ITEM_DESCRIPTION)) == ITEM


def test_spec_with_unknown_field_is_rejected(spark):
    with pytest.raises(SchemaError, match="exactly the fields"):
        TableSpec.from_json(json.dumps({**ITEM_DESCRIPTION, "key": "id"}))


@pytest.mark.parametrize(
    ("fields", "message"),
    [
        ({"keys": ("nope",)}, "no column nope"),
        ({"version": "nope"}, "no column nope"),
        ({"partition": "nope"}, "no column nope"),
        ({"keys": ()}, "needs distinct key columns"),
        ({"keys": ("id", "modified")}, "outside the key"),
        ({"partition": "modified"}, "must be partitioned by"),
        ({"name": "../item"}, "must be a letter"),
        ({"schema": schema_with_column("_stored")}, "must be a letter"),
        ({"schema": schema_with_column("ID")}, "twice"),
    ],
)
def test_invalid_specs_are_rejected(fields, message):
    with pytest.raises(SchemaError, match=message):
        replace(ITEM, **fields)
