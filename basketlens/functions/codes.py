"""Codes and business rules of the two data sets, kept as parameters."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class EventCodes:
    """Web event type codes and the special pages of the shop.

    Event types: 1 page view, 2 add to cart, 3 purchase, 4 ad impression,
    5 ad click. Page 12 is the checkout page and page 13 the order
    confirmation page.
    """

    view: int = 1
    cart_add: int = 2
    purchase: int = 3
    impression: int = 4
    click: int = 5
    checkout_page: int = 12
    confirmation_page: int = 13


DEFAULT_CODES = EventCodes()


@dataclass(frozen=True)
class RetailRules:
    """Loyalty programme rules of the restaurant.

    Ten points per unit of price; twenty for the bonus products or during the
    first week of membership (join day plus six days).
    """

    rate: int = 10
    multiplier: int = 2
    bonus_products: tuple[str, ...] = ("nigiri platter",)
    welcome_days: int = 7
    balance_cutoff: dt.date = dt.date(2024, 1, 31)


DEFAULT_RULES = RetailRules()

#: The account that restaurant sales without a customer of their own are booked on.
WALK_IN = "C000000000"
