"""Business segments as Column predicates.

A segment is a rule on branch, customer id and customer name. The constants are parameters of
:class:`SegmentRules`; the defaults are the agency's own. Every comparison with NULL counts as false.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment keys in reporting order.
SEGMENTS = ["all", "main", "separate", "key_customer", "name_match", "core"]

SEGMENT_LABELS = {
    "all": "All branches",
    "main": "Main business (every branch but the separate one)",
    "separate": "Separate branch",
    "key_customer": "Key customer",
    "name_match": "Customers matching the name pattern",
    "core": "Core business (core branches, without key customer and name pattern)",
}


@dataclass(frozen=True)
class SegmentRules:
    # The branch run as a separate business.
    separate_branch: str = "12703"
    # The single key customer id.
    key_customer: str = "464"
    # Lower-case fragment of customer names reported on their own.
    name_fragment: str = "vab"
    # Branches of the core business.
    core_branches: tuple[str, ...] = ("12701", "12702", "12704", "12705")

    def flags(
        self,
        branch: Column | None = None,
        customer: Column | None = None,
        name: Column | None = None,
    ) -> dict[str, Column]:
        """One boolean Column per segment key (never NULL)."""
        branch = F.col("vestigingseenheidreferentieid") if branch is None else branch
        customer = F.col("klantreferentieid") if customer is None else customer
        name = F.col("klantnaam") if name is None else name

        def b(c: Column) -> Column:
            return F.coalesce(c, F.lit(False))

        name_match = F.lower(F.coalesce(name, F.lit(""))).contains(self.name_fragment)
        return {
            "all": F.lit(True),
            "main": b(branch != self.separate_branch),
            "separate": b(branch == self.separate_branch),
            "key_customer": b(customer == self.key_customer),
            "name_match": name_match,
            "core": b(
                branch.isin(*self.core_branches)
                & (customer.isNull() | (customer != self.key_customer))
                & ~name_match
            ),
        }

    def predicate(self, segment: str) -> Column:
        flags = self.flags()
        if segment not in flags:
            raise ValueError(f"unknown segment {segment!r}; known: {', '.join(SEGMENTS)}")
        return flags[segment]

    def segment_array(self, segments: list[str] | None = None) -> Column:
        """Array of the segment keys a row belongs to (for one explode instead of one scan per segment)."""
        flags = self.flags()
        keys = segments or SEGMENTS
        return F.filter(
            F.array(*[F.when(flags[k], F.lit(k)) for k in keys]),
            lambda x: x.isNotNull(),
        )


DEFAULT_RULES = SegmentRules()


def segment_label(segment: str) -> str:
    return SEGMENT_LABELS.get(segment, segment)
