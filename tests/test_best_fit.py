from ledgerline.plans import matching as m
from ledgerline.tables import Tables


def _sides(spark, declared, invoiced):
    # Made-up lines for the test: one key, (quantity, amount) pairs as given.
    dec = spark.createDataFrame(
        [("PE", "9001", "P1", "f", i, q, str(a)) for i, (q, a) in enumerate(declared)],
        "country string, invoice_no string, product string, source_file string, row_no long, pair_qty long, "
        "line_amount string")
    inv = spark.createDataFrame(
        [("PE", "9001", "P1", (i + 1) * 10, i, q, a) for i, (q, a) in enumerate(invoiced)],
        "country string, invoice_no string, product string, line_no int, _tiebreak long, pair_qty long, "
        "line_amount double")
    return dec, inv


def test_missing_line_does_not_shift_exact_matches(spark):
    # The invoice lacks the first declared line; positional pairing would shift both others.
    dec, inv = _sides(spark, [(1, 10.0), (2, 20.0), (3, 30.0)], [(2, 20.0), (3, 30.0)])
    out = {(r.dec_row_no, r.inv_line_no, r.fit) for r in m.best_fit_pairs(dec, inv).collect()}
    assert out == {(1, 10, "EXACT"), (2, 20, "EXACT"), (0, None, "UNMATCHED")}


def test_every_line_appears_once(spark, sf001):
    t = Tables(spark, sf001)
    dec = m.declared_lines(t.declaration_rows, t.origin_codes)
    inv = m.invoice_lines_to_pair(t.invoice_lines, t.declaration_rows)
    pairs = m.best_fit_pairs(dec, inv)
    rows = pairs.collect()
    assert sum(1 for r in rows if r.dec_row_no is not None) == dec.count()
    assert sum(1 for r in rows if r.inv_line_no is not None) == inv.count()
    assert len({(r.dec_source_file, r.dec_row_no) for r in rows if r.dec_row_no is not None}) == dec.count()
    # Per key, exact pairs plus the pairing of the rest still give max(d, i) rows.
    assert len(rows) == m.line_pairs(spark, sf001).count()
