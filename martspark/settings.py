"""Business settings for a run. Jobs take them as an argument and never read the system clock."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from martspark.operators.rules import Rule


@dataclass(frozen=True)
class Settings:
    """Business configuration for a pipeline run.

    Attributes:
        as_of: logical run date. Later sales are rejected, and its month is treated as incomplete.
        high_value_above: lifetime revenue in USD above which a customer is high value.
        medium_value_above: lifetime revenue in USD above which a customer is medium value.
        daily_budget: daily revenue target in USD.
        tolerance: maximum difference allowed when reconciling two totals.
        calendar_start: first day of the date dimension.
        calendar_end: last day of the date dimension. Sales outside the calendar range are
            excluded from the fact table.
        fiscal_start_month: calendar month in which the fiscal year begins.
        at_risk_days: days without a purchase after which a customer is at risk.
        currencies: the currency codes accepted on order lines.
        status_synonyms: pairs mapping an uppercase line status to its canonical status.
        extra_rules: data-quality rules checked in addition to the standard ones.
    """

    as_of: date
    high_value_above: Decimal = Decimal(100_000)
    medium_value_above: Decimal = Decimal(25_000)
    daily_budget: Decimal = Decimal(60_000)
    tolerance: Decimal = Decimal("0.01")
    calendar_start: date = date(2024, 1, 1)
    calendar_end: date = date(2027, 12, 31)
    fiscal_start_month: int = 4
    at_risk_days: int = 180
    currencies: tuple[str, ...] = ("USD", "EUR", "GBP", "CAD", "INR", "MXN")
    status_synonyms: tuple[tuple[str, str], ...] = (("SHIPPED", "COMPLETED"),)
    extra_rules: tuple[Rule, ...] = ()

    def __post_init__(self) -> None:
        if self.medium_value_above >= self.high_value_above:
            raise ValueError("medium_value_above must be below high_value_above")
        if self.calendar_start > self.calendar_end:
            raise ValueError("calendar_start must not be after calendar_end")
        if not 1 <= self.fiscal_start_month <= 12:
            raise ValueError("fiscal_start_month must be between 1 and 12")
        if self.tolerance < 0 or self.daily_budget < 0:
            raise ValueError("tolerance and daily_budget must not be negative")
        if self.at_risk_days < 1:
            raise ValueError("at_risk_days must be at least 1")
        if not self.currencies:
            raise ValueError("at least one currency must be accepted")

    @classmethod
    def from_toml(cls, path: str, as_of: date) -> Settings:
        """Load settings from a TOML file keyed by attribute name. Omitted keys use their defaults."""
        with open(path, "rb") as file:
            config = tomllib.load(file, parse_float=Decimal)
        if "currencies" in config:
            config["currencies"] = tuple(config["currencies"])
        if "status_synonyms" in config:
            config["status_synonyms"] = tuple(config["status_synonyms"].items())
        config["extra_rules"] = tuple(
            Rule(**rule) for rule in config.get("extra_rules", ())
        )
        return cls(as_of, **config)

    @property
    def running_month(self) -> date:
        """First day of the current, incomplete month (the one containing ``as_of``)."""
        return self.as_of.replace(day=1)
