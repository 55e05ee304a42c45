"""Input and output schema options for the KPI job, for sources that extend the standard schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from dockledger.feeds import DELIVERIES, FEEDS, ORDERS, Feed
from dockledger.plans.layers import CLEAN_COLUMNS

_SUFFIXES = {ORDERS.name: "_order", DELIVERIES.name: "_delivery"}


@dataclass(frozen=True)
class SchemaOptions:
    """Schema extensions: ``fractional`` allows non-integer quantities; ``further`` lists extra columns by feed name.

    Extra columns are packed into one string array per feed during cleaning, so they cannot collide with job columns.
    """

    fractional: bool = False
    further: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def widen(self, feed: Feed) -> Feed:
        """Return a copy of the feed with these options applied to its schema."""
        quantity_override = {feed.quantity: "double"} if self.fractional else {}
        array_columns = dict.fromkeys(self.gathered(feed), "array<string>")
        return replace(
            feed, columns={**feed.columns, **quantity_override, **array_columns}
        )

    def gathered(self, feed: Feed) -> dict[str, Sequence[str]]:
        """Map the feed's array column to the extra columns packed into it. Empty if the feed has none."""
        names = self.further.get(feed.name)
        return {f"further_{feed.name}": names} if names else {}

    def published_names(self) -> dict[tuple[str, str], str]:
        """Map each extra column's (feed name, header name) to its output name in the clean table.

        A name that collides with a column of the other feed or the clean table gets its feed's suffix.
        """
        extra_columns = [
            (feed, name) for feed, names in self.further.items() for name in names
        ]
        reserved_names = [*CLEAN_COLUMNS, *(name for _, name in extra_columns)]
        output_names = {}
        for feed, name in extra_columns:
            candidate = name
            while (
                reserved_names.count(candidate) > (candidate == name)
                or candidate in output_names.values()
            ):
                candidate += _SUFFIXES[feed]
            output_names[feed, name] = candidate
        return output_names

    def clean_columns(self) -> dict[str, str]:
        """Return the column names and types of the published clean table."""
        quantity_types = {
            feed.quantity: self.widen(feed).columns[feed.quantity] for feed in FEEDS
        }
        return {
            **CLEAN_COLUMNS,
            **quantity_types,
            **dict.fromkeys(self.published_names().values(), "string"),
        }

    def spread(self, clean_df: DataFrame) -> DataFrame:
        """Unpack the clean table's extra-column arrays into individual columns."""
        extra_columns = [
            get(f"further_{feed}", self.further[feed].index(name)).alias(output_name)
            for (feed, name), output_name in self.published_names().items()
        ]
        return clean_df.select(*CLEAN_COLUMNS, *extra_columns)
