"""Column expressions: text trimming, money parsing and role-label parts."""

from salarium.functions.money import is_wellformed_money, money_text, parse_money
from salarium.functions.roles import (
    contract_days,
    position_pieces,
    role_base,
    role_count,
    role_suffix,
)
from salarium.functions.text import trim_spaces

__all__ = [
    "contract_days",
    "is_wellformed_money",
    "money_text",
    "parse_money",
    "position_pieces",
    "role_base",
    "role_count",
    "role_suffix",
    "trim_spaces",
]
