"""Features and labels for predicting a repossessed device's resale value as a share of its price."""

from pyspark.sql import DataFrame

from daybook.functions.columns import named_exprs
from daybook.functions.days import SECONDS_PER_DAY
from daybook.functions.numbers import safe_divide
from daybook.learning.terms import TERM_COLUMNS, TERM_FEATURES
from daybook.learning.training import ModelSpec
from daybook.risk.repossession import RepossessionAssumptions

GRADES = ("good", "worn", "damaged", "scrap")

# Depreciation is proportional to remaining value, so age interacts with grade: better devices lose more per year.
RESALE_VALUE = ModelSpec(
    name="resale_value",
    is_classifier=False,
    numbers={
        **TERM_FEATURES,
        "years": "years",
        "age_unknown": "years IS NULL",
        "cash_price_share": safe_divide("cash_price_cents", "price_cents"),
        **{grade: f"unit_grade = '{grade}'" for grade in GRADES},
        **{
            f"years_if_{grade}": f"IF(unit_grade = '{grade}', years, 0)"
            for grade in GRADES
        },
    },
    categories=("unit_grade", "product_id", "category"),
    fallback=RepossessionAssumptions().value,
    is_at_most_one=False,
    penalty=0.005,
)


def resale_examples(
    repossessions: DataFrame, accounts: DataFrame, products: DataFrame
) -> DataFrame:
    """Build examples for repossessions on accounts with a positive price. Unsold devices have a null label."""
    age_years = f"(unix_seconds(repossessed_at) - unix_seconds(registered_at)) / {365 * SECONDS_PER_DAY}"
    return (
        repossessions.join(accounts.where("price_cents > 0"), "account_id")
        .join(products, "product_id", "left")
        .select(
            "repossession_id",
            "account_id",
            "cash_price_cents",
            *RESALE_VALUE.categories,
            *TERM_COLUMNS,
            *named_exprs(
                years=age_years, label=safe_divide("resale_cents", "price_cents")
            ),
        )
    )
