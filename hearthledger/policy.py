"""Reporting configuration shared by all households."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timedelta


@dataclass(frozen=True)
class Policy:
    """Settings for report scope and categories that need special handling.

    Attributes:
        years: Calendar years that reports cover; they need not be contiguous.
        today: The reporting date. Its month is incomplete and is excluded from averages.
        transfer_categories: Categories whose outflows are always excluded from spend.
        card_payment_category: The category in which card keywords are matched.
        transfer_category: The category in which transfer merchants and keywords are matched.
        income_transfer_categories: Categories whose unlabelled inflows are excluded from income.
        uncategorised_source: Fallback source name for income with no label or category.
        top_categories: Maximum number of entries in category rankings.
        top_merchants: Maximum number of entries in merchant rankings.
        page_size: Number of rows on the first page of a spend listing.
        shown_categories: Number of spending trend lines shown by default.
        shown_sources: Number of income trend lines shown by default.
        hidden_sources: Sources excluded when ranking the default income trend lines.
        pinned_sources: Sources shown regardless of rank.
    """

    years: tuple[int, ...] = (2025, 2026)
    today: date = field(default_factory=date.today)
    transfer_categories: tuple[str, ...] = ("Balance Adjustments",)
    card_payment_category: str = "Credit Card Payment"
    transfer_category: str = "Transfer"
    income_transfer_categories: tuple[str, ...] = (
        "Transfer",
        "Credit Card Payment",
        "Balance Adjustments",
    )
    uncategorised_source: str = "nan"
    top_categories: int = 15
    top_merchants: int = 12
    page_size: int = 200
    shown_categories: int = 5
    shown_sources: int = 3
    hidden_sources: tuple[str, ...] = ("Other Income",)
    pinned_sources: tuple[str, ...] = ("Rental Income",)

    @property
    def current_month(self) -> str:
        """The current, incomplete month, as ``yyyy-MM``."""
        return f"{self.today:%Y-%m}"

    @property
    def previous_month(self) -> str:
        """The last completed month, as ``yyyy-MM``."""
        return f"{self.today.replace(day=1) - timedelta(days=1):%Y-%m}"

    @property
    def previous_quarter_start(self) -> datetime:
        """The start of the last completed quarter, which is also the preceding quarter's close."""
        year, quarter = divmod(self.today.year * 4 + (self.today.month - 1) // 3 - 1, 4)
        return datetime(year, quarter * 3 + 1, 1)
