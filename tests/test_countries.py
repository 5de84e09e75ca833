"""Countries of listings, resolved in sets, against the rule applied one by one."""
import random

import pytest

from strata import schemas
from strata.operators import layers


def one_by_one(refs, stored):
    """Country names and links in listing order; each new stub is seen by the references after it."""
    known = [(i, a, n, link) for i, a, n, link in sorted(stored)]
    found = {}
    for a, name, link, *_ in sorted(refs, key=lambda r: r[3:]):
        if (a, name, link) in found:
            continue
        s_name, s_link = ((x or "").strip() or None for x in (name, link))
        if a is None or not (s_name or s_link):
            found[a, name, link] = None
            continue
        ids = [i for i, b, _, k in known if b == a and s_link and k == s_link] or [i for i, b, n, _ in known if b == a and s_name and n == s_name]
        if not ids:
            ids = [("new", len(known))]
            known.append((ids[0], a, s_name, s_link))
        found[a, name, link] = ids[0]
    return found


@pytest.mark.parametrize("seed", range(2))
def test_sets_equal_the_rule_one_by_one(spark, seed):
    """Names and links from small pools form chains in which each reference shares one of them with the next."""
    rng = random.Random(seed)
    pick = lambda letter, n: rng.choice([None, " ", *[f"{letter}{i}" for i in range(n)], f" {letter}1 "])
    refs = [(rng.choice([1, 2, None]), pick("N", 9), pick("/l", 9), 0, i // 10, i % 10) for i in range(70)]
    refs += [(3, f"N{(i + 1) // 2}", f"/l{i // 2}", 0, 9, i) for i in range(10)]
    stored = [(i, rng.choice([1, 2]), f"N{rng.randrange(9)}", rng.choice([None, f"/l{rng.randrange(9)}"])) for i in range(1, 5)]
    countries = spark.createDataFrame([(i, a, n, link, "{}", None) for i, a, n, link in stored], schemas.RAW_COUNTRIES)
    df = spark.createDataFrame(refs, "id_alliance long, country_name string, country_link string, o_fetch int, o_section int, o_entry int").repartition(4)
    resolved, stubs = layers.resolve_country(df, countries)
    got = {(r["id_alliance"], r["country_name"], r["country_link"]): (r["country_id"], r["created"]) for r in resolved.collect()}
    want = one_by_one(refs, stored)
    assert got.keys() == want.keys()
    new = sorted({w for w in want.values() if isinstance(w, tuple)}, key=lambda w: w[1])
    ids = sorted(r["id"] for r in stubs.collect())
    assert len(ids) == len(new) and ids[0] > 4
    named = dict(zip(new, ids))
    assert {k: v[0] for k, v in got.items()} == {k: named.get(w, w) for k, w in want.items()}
    assert sum(created for _, created in got.values()) == len(new)
