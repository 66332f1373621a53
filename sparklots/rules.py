"""Business rules of the capital-gains calculation, in one frozen object.

The defaults reproduce the long-standing behaviour of the yearly report:

* a tax year ``Y`` is reported from 30 June ``Y-1`` to 1 July ``Y``, both
  days included (``strict_year=False``); the stored ``tax_year`` of a sale is
  always the exact 1 July to 30 June year;
* a purchase made on the same day as a sale may supply it (``same_day=True``);
* expenses add GST to a fee that already includes it (``add_gst=True``);
* a gain on shares held ``long_term_days`` days or more is multiplied by
  ``long_term_factor``; shorter gains and all losses count in full.

``STRICT_RULES`` corrects the first three points. The rules reproduce a
calculation; they are not tax advice.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal


@dataclass(frozen=True)
class Rules:
    strict_year: bool = False
    same_day: bool = True
    add_gst: bool = True
    long_term_days: int = 365
    long_term_factor: Decimal = Decimal("0.5")

    def with_(self, **changes) -> "Rules":
        return replace(self, **changes)


DEFAULT_RULES = Rules()
STRICT_RULES = Rules(strict_year=True, same_day=False, add_gst=False)
