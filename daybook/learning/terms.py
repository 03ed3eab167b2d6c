"""Model features derived from contract terms."""

from daybook.functions.numbers import safe_divide
from daybook.history.rules import FINANCED_CENTS

TERM_COLUMNS = ("price_cents", "down_payment_cents", "included_centidays", "rate_cents")

TERM_FEATURES = {
    "price": "log10(price_cents)",
    "term": f"log10({safe_divide(FINANCED_CENTS, 'rate_cents')})",
    "down_payment_share": safe_divide("down_payment_cents", "price_cents"),
    "included_months": "included_centidays / 3000",
}
