"""Cell-level comparison expressions and change types for a pair of rows."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import lit, struct, when

# Values of the report's ``type`` column, in report order.
NEW = "New"
MISSED = "Missed"
CHANGED = "Changed"
CHANGE_TYPES = (NEW, MISSED, CHANGED)


@dataclass(frozen=True, eq=False)
class Cell:
    """A column's comparison values (``old``, ``new``) and display values (``old_shown``, ``new_shown``)."""

    name: str
    old: Column
    new: Column
    old_shown: Column
    new_shown: Column

    @cached_property
    def differs(self) -> Column:
        """True unless the two values are equal or both null."""
        return ~self.old.eqNullSafe(self.new)

    @cached_property
    def changed(self) -> Column:
        """True if both values are non-null and unequal; null if either is null."""
        return self.old != self.new

    @cached_property
    def kind(self) -> Column:
        """Change type of a differing cell: New if old is null, Missed if new is null, else Changed."""
        return (
            when(self.old.isNull(), NEW)
            .when(self.new.isNull(), MISSED)
            .otherwise(CHANGED)
        )

    def entry(self, change_type: Column) -> Column:
        """Build a report entry struct for this cell with the given ``change_type``."""
        return struct(
            lit(self.name).alias("column_name"),
            self.old_shown.alias("old_value"),
            self.new_shown.alias("new_value"),
            change_type.alias("type"),
        )
