"""Site-specific business rules, passed to jobs as arguments. The defaults are the standard rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

# Work item states, as recorded by the shop floor.
WAITING = "PENDIENTE"
PAUSED = "PAUSADO"
DONE = "LISTO"

# ERP order status and document type codes.
OPEN_ORDER = "A"
CLOSED_ORDER = "C"
INVOICE = "F"
CREDIT_OR_DEBIT_NOTE = "N"

OTHER_CATEGORY = "OTRO"
PACKING_CATEGORY = "EMBALADO"
PACKING_KEYWORD = "EMBAL"

# (keyword, category) pairs matched against a step's description. The first match wins, so the packing
# keyword is needed even though it maps to the default: it takes precedence over the two rules after it.
STEP_KEYWORDS = (
    ("CALA", "CALADO"),
    ("EMPLA", "EMPLACADO"),
    ("ENCOL", "ENCOLADO"),
    ("IMPR", "IMPRESION"),
    ("MULTI", "MULTIPLE"),
    ("PEGA", "PEGADO"),
    ("PLIZ", "PLIZADO"),
    ("EMBAL", "OTRO"),
    ("TROQUE", "TROQUELADO"),
    ("TROZ", "TROZADO"),
)


@dataclass(frozen=True)
class Rules:
    """Business rules for backlog selection, step classification, sheet identification and data retention."""

    open_status: str = OPEN_ORDER
    # The first order number in scope for planning, and later orders to exclude.
    first_order: int = 13215
    excluded_orders: Sequence[int] = (13344, 13388, 13427, 13433)
    billable_types: Sequence[str] = (INVOICE, CREDIT_OR_DEBIT_NOTE)

    step_keywords: Sequence[tuple[str, str]] = STEP_KEYWORDS
    default_category: str = OTHER_CATEGORY
    skipped_categories: Sequence[str] = (PACKING_CATEGORY,)

    # A material is a sheet if its description contains any of sheet_keywords and none of non_sheet_keywords.
    sheet_keywords: Sequence[str] = ("PLACA",)
    non_sheet_keywords: Sequence[str] = ("ADHESIVO",)
    # Maps incorrect material codes to correct ones. These override the corrections in the catalog.
    code_corrections: Mapping[str, str] = field(default_factory=dict)

    retention_months: int = 6

    @property
    def named_categories(self) -> list[str]:
        """The sorted categories that the keywords map to, excluding the default category."""
        return sorted(
            {category for _, category in self.step_keywords} - {self.default_category}
        )

    def with_category(self, keyword: str, category: str) -> Rules:
        """Return a copy of these rules with `keyword` remapped to `category`, preserving match order."""
        updated_keywords = tuple(
            (kw, category if kw == keyword else old_category)
            for kw, old_category in self.step_keywords
        )
        return replace(self, step_keywords=updated_keywords)


DEFAULT_RULES = Rules()
