"""Field order and types of the three tab-separated feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    get,
    lit,
    raise_error,
    size,
)

from trailmood.functions.fields import (
    join_fields,
    parse_field,
    render_field,
    split_fields,
)


@dataclass(frozen=True)
class RecordLayout:
    """The field names and Spark types of a record, in file order."""

    types: dict[str, str]

    @property
    def names(self) -> list[str]:
        """The field names in file order."""
        return list(self.types)

    @property
    def schema(self) -> str:
        """The fields as a DDL schema."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    def parse(self, lines_df: DataFrame, *, strict: bool = False) -> DataFrame:
        """Parse ``line`` into additional typed columns and a field count, ``n_fields``.

        Extra fields are ignored. Missing or malformed fields become null and the row is kept. With
        ``strict``, they instead fail any query that reads them.
        """

        def parse_column(index: int, name: str) -> Column:
            value = parse_field(get("_fields", index), self.types[name])
            if strict:
                value = coalesce(
                    value, raise_error(concat(lit(f"bad {name}: "), "line"))
                )
            return value.alias(name)

        # The explode blocks predicate pushdown, so downstream filters do not each re-split the line.
        split_df = lines_df.withColumn("_fields", explode(array(split_fields())))
        typed_cols = [
            parse_column(index, name) for index, name in enumerate(self.types)
        ]
        return split_df.select(
            *lines_df.columns, *typed_cols, size("_fields").alias("n_fields")
        )

    def render(self) -> Column:
        """Serialize a row's fields as a tab-separated line."""
        return join_fields(*[render_field(*field) for field in self.types.items()])


CHECKIN = RecordLayout(
    {
        "checkin_id": "string",
        "user_id": "string",
        "session_id": "string",
        "utc_time": "timestamp_ntz",
        "tz_offset_min": "int",
        "lat": "double",
        "lon": "double",
        "category": "string",
        "subcategory": "string",
    }
)

TWEET = RecordLayout(
    {
        "utc_epoch_s": "bigint",
        "country_name": "string",
        "country_code": "string",
        "place_type": "string",
        "city": "string",
        "lang": "string",
        "username": "string",
        "screen_name": "string",
        "tz_offset_min": "bigint",
        "n_friends": "bigint",
        "text": "string",
        "lat": "double",
        "lon": "double",
    }
)

CITY = RecordLayout(
    {
        "city": "string",
        "lat": "double",
        "lon": "double",
        "country_code": "string",
        "country": "string",
    }
)
