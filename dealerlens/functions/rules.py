"""The incentive plan's business rules as Spark column expressions.

All money arithmetic is exact decimal arithmetic.  Spark widens decimal types
on every ``*`` and ``+`` and, past 38 digits, silently drops fraction digits;
the casts below keep every intermediate result within 38 digits so that no
digit is lost:

* non-tire sales ``S`` enter the commission as DECIMAL(19,2) (17 integer
  digits, far beyond any dealer-month total);
* objectives ``O`` are DECIMAL(24,13) and rates carry two decimals, so the
  stacked commission needs at most 17 fraction digits and is exact in
  DECIMAL(38,17) before it is widened to the published DECIMAL(38,18).

Rules keep the branch order of the plan, because that order decides where a
NULL falls: a NULL ``S`` or ``O`` is 'Tier 4' and gives a NULL commission; a
NULL tire total earns no tire award.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from dealerlens.functions.dates import col_of

SALES_RULE_TYPE = DecimalType(19, 2)
COMMISSION_EXACT_TYPE = DecimalType(36, 17)
PAYOUT_TYPE = DecimalType(38, 18)


def dec(value) -> Column:
    """A decimal literal with its natural precision and scale."""
    d = Decimal(str(value)).normalize()
    if d == d.to_integral_value():
        d = d.quantize(Decimal(1))
    return F.lit(d)


@dataclass(frozen=True)
class IncentivePlan:
    """Thresholds, rates and awards of the monthly incentive plan."""

    # Tier boundaries as fractions of the sales objective.
    tier_2_from: Decimal = Decimal("0.9")
    tier_4_above: Decimal = Decimal("1.25")
    # Stacked commission rates on non-tire sales for tiers 2, 3 and 4.
    rates: tuple[Decimal, Decimal, Decimal] = (
        Decimal("0.05"), Decimal("0.06"), Decimal("0.07"))
    # Tire awards for reaching tire thresholds 1, 2 and 3.
    tire_awards: tuple[int, int, int] = (100, 150, 250)
    # Regional top-n flat bonus.
    top_n: int = 5
    top_bonus: int = 300
    # National top-k tire bonus per unit.
    top_tire_k: int = 10
    per_tire_unit: int = 3
    # Eligibility: penetration strictly above this share of the peer mean.
    eligibility_ratio: Decimal = Decimal("0.9")
    # A category is a tire category when it contains this text, ignoring case.
    tire_pattern: str = "tires"
    tier_labels: tuple[str, str, str, str] = field(
        default=("Tier 1", "Tier 2", "Tier 3", "Tier 4"))


DEFAULT_PLAN = IncentivePlan()


def is_tire_category(category: Column | str, plan: IncentivePlan = DEFAULT_PLAN) -> Column:
    """True when the category contains the tire word, ignoring case.

    NULL for a NULL category: such a part is neither tire nor non-tire.
    ``lower`` is Unicode-aware, so 'NEUMÁTICOS / TIRES' matches while
    'Tire Valves', 'TIRE CHAINS' and 'Wheels and Tyres' do not.
    """
    return F.lower(col_of(category)).contains(plan.tire_pattern)


def attainment_tier(sales: Column, objective: Column,
                    plan: IncentivePlan = DEFAULT_PLAN) -> Column:
    """'Tier 1' below 90% of the objective, 'Tier 2' below 100%, 'Tier 3' up
    to 125% inclusive, 'Tier 4' above -- and 'Tier 4' when either is NULL."""
    t1, t2, t3, t4 = plan.tier_labels
    return (F.when(sales < dec(plan.tier_2_from) * objective, t1)
            .when(sales < objective, t2)
            .when(sales <= dec(plan.tier_4_above) * objective, t3)
            .otherwise(t4))


def stacked_commission(sales: Column, objective: Column,
                       rates=None, plan: IncentivePlan = DEFAULT_PLAN) -> Column:
    """Stacked commission, exact, as DECIMAL(38,18).

    Tier 1 earns 0; tier 2 earns r1*S; tier 3 adds r2*(S-O); tier 4 adds
    r3*(S-1.25*O).  NULL when S or O is NULL.
    """
    r1, r2, r3 = (dec(r) for r in (rates or plan.rates))
    s = sales.cast(SALES_RULE_TYPE)
    o = objective
    base = r1 * s
    over = base + r2 * (s - o)
    top = over + r3 * (s - dec(plan.tier_4_above) * o)
    value = (F.when(s < dec(plan.tier_2_from) * o, F.lit(0))
             .when(s < o, base)
             .when(s <= dec(plan.tier_4_above) * o, over)
             .otherwise(top))
    return value.cast(PAYOUT_TYPE)


def threshold_award(units: Column, t1: Column, t2: Column, t3: Column,
                    plan: IncentivePlan = DEFAULT_PLAN) -> Column:
    """Highest tire award whose threshold is reached; comparisons with NULL fail."""
    a1, a2, a3 = plan.tire_awards
    return (F.when(units >= t3, F.lit(a3))
            .when(units >= t2, F.lit(a2))
            .when(units >= t1, F.lit(a1))
            .otherwise(F.lit(0))).cast("int")


def rank_bonus(rank: Column, cutoff: int, amount: Column | int) -> Column:
    """``amount`` when the rank is within the cutoff, else 0."""
    amt = amount if isinstance(amount, Column) else F.lit(amount)
    return F.when(rank <= cutoff, amt).otherwise(F.lit(0))


def total_payout(commission: Column, tire_award: Column, top_bonus: Column,
                 tire_bonus: Column) -> Column:
    """Sum of the four payout terms; any NULL term makes the total NULL.

    The integer terms are added first so that the decimal sum needs one more
    integer digit only, keeping all 18 fraction digits exact.
    """
    whole = (tire_award.cast("long") + top_bonus.cast("long")
             + tire_bonus.cast("long")).cast(DecimalType(19, 0))
    return (commission.cast(COMMISSION_EXACT_TYPE) + whole).cast(PAYOUT_TYPE)


def guarded_ratio(num: Column, den: Column) -> Column:
    """``num/den`` as a double; 0 when the divisor is NULL or 0.

    The operands are exact; only the final division is done in double.
    """
    return (F.when(den.isNull() | (den == 0), F.lit(0.0))
            .otherwise(num.cast("double") / den.cast("double")))


def growth_rate(now: Column, prior: Column) -> Column:
    """``(now - prior)/prior`` as a double, 0 when prior is NULL or 0."""
    return guarded_ratio(now - prior, prior)
