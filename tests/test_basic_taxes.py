"""The basic report's duty and VAT counts against plain decimal arithmetic."""

import random
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.operators.intervals import count_covering
from ledgerline.plans.basic import least_sum, reconcile_basic
from tests.test_country_rules import folder_of, lines, rate


def rounded(value, places, how=ROUND_HALF_UP):
    return value.quantize(Decimal(1).scaleb(-places), how)


def expected(amount, fee, duty_rate, vat_rate, fx=None):
    """Duty and VAT in cents as the report rounds them; ``fx`` where VAT is converted."""
    duty = rounded((amount + fee) * duty_rate, 8)
    vat = (duty + amount + fee) * vat_rate
    vat = rounded(vat, 8) if fx is None else rounded(vat * fx, 6)
    return [rounded(x, 2, ROUND_HALF_EVEN) for x in (duty, vat)]


RATES = st.sampled_from([0, 1, 60_000, 105_000, 190_000, 333_333, 999_999])


@settings(max_examples=2000, deadline=None)
@given(total=st.integers(0, 10 ** 9) | st.integers(-10 ** 6, 0), duty_rate=RATES, vat_rate=RATES, fx=st.none() | st.sampled_from([0, 1_000_000, 3_812_345_678, 17]))
def test_least_sum_undoes_the_rounding(total, duty_rate, vat_rate, fx):
    def cents(x):
        duty, vat = expected(Decimal(x).scaleb(-4), Decimal(0), *(Decimal(r).scaleb(-6) for r in (duty_rate, vat_rate)), None if fx is None else Decimal(fx).scaleb(-6))
        return int(duty.scaleb(2)), int(vat.scaleb(2))

    for own, rates, place in ((cents(total)[0], (duty_rate,), 0), (cents(total)[1], (duty_rate, vat_rate, fx), 1)):
        first = least_sum(own, *rates)
        assert first <= total
        after = least_sum(own + 1, *rates)
        assert after is None or after > total
        if first > -10 ** 17:
            assert cents(first)[place] == own > cents(first - 1)[place]


def test_covering_intervals(spark):
    dice = random.Random(1)
    intervals = [(dice.choice("ab"), a, a + dice.randrange(1 << 26), dice.randrange(1, 4)) for a in (dice.randrange(-1 << 27, 1 << 27) for _ in range(300))]
    points = [(dice.choice("abc"), dice.choice([dice.randrange(-1 << 27, 1 << 27), intervals[i][1], intervals[i][2]])) for i in range(300)] + [(None, 1)]
    found = count_covering(spark.createDataFrame(points + points[:5], "k string, at long"), spark.createDataFrame(intervals, "k string, start long, stop long, n long"), ["k"])
    assert sorted(tuple(r) for r in found.collect()) == sorted(
        {(k, at, sum(n for key, start, stop, n in intervals if key == k and start <= at < stop)) for k, at in points if k})


def test_hot_key_with_different_fees(spark, tmp_path):
    """Every line of one key, built from the raw tables: rates of 0, exact half cents, missing fees and copies."""
    dice = random.Random(2)
    amounts = [Decimal(dice.randrange(10 ** 6)).scaleb(-2) for _ in range(1500)]
    declared = []
    for i in range(1500):
        fee = Decimal(dice.randrange(500)).scaleb(-2)
        duty, vat = expected(dice.choice(amounts), fee, Decimal("0.05"), Decimal("0.1"), Decimal("2.5"))
        declared.append({"product": "P", "fee": None if i % 50 == 0 else str(fee), "duty_amount": str(duty), "vat_amount": "-" if i % 70 == 0 else str(vat), "fx_rate": "2.5"})
    made = lines(declared, [{"product_no": "P", "line_amount": a} for a in amounts], "CO", ("1234", "1234"))
    report = {r.line_no: r for r in reconcile_basic(spark, folder_of(spark, tmp_path, **made, tariff_rates=[rate("CO", "1234", "0.05", "0.1")])).collect()}
    assert len(report) == 1500
    for i in range(0, 1500, 50):
        counts = {f"{status}_{tax}": 0 for status in ("equal", "different", "blank") for tax in ("duty", "vat")}
        for d in declared:
            taxes = expected(amounts[i], Decimal(d["fee"]), Decimal("0.05"), Decimal("0.1"), Decimal("2.5")) if d["fee"] else (None, None)
            for tax, value in zip(("duty", "vat"), taxes, strict=True):
                own = d[f"{tax}_amount"]
                counts[f"{'blank' if value is None or own == '-' else 'equal' if value == Decimal(own) else 'different'}_{tax}"] += 1
        assert {c: report[10 * (i + 1)][c] for c in counts} == counts
