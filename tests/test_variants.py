"""Variant chains and families against direct graph walks."""

from __future__ import annotations

from collections import defaultdict

from conftest import tables
from helpers import write_corpus

from lexitally.plans import lists

# Made-up variant pairs: a chain, a two-word cycle entered from outside, a conflict,
# padding and case, a self pair and an empty side.
PAIRS = [
    ("Ran ", "run", "en"), ("running", "ran", "en"), ("runs", "run", None),
    ("a1", "b1", None), ("b1", "a1", None), ("x1", "a1", None),
    ("colour", "color", "en"), ("colour", "colr", "en"),
    ("same", "SAME", None), ("", "void", None),
]


def _direct_chains(pairs):
    m = defaultdict(list)
    for v, c in pairs:
        m[v].append(c)
    nxt = {v: min(cs) for v, cs in m.items()}
    out = {}
    for v in nxt:
        seen, cur, steps = [v], v, 0
        while cur in nxt:
            cur = nxt[cur]
            steps += 1
            if cur in seen:
                out[v] = (min(seen[seen.index(cur):]), steps)
                break
            seen.append(cur)
        else:
            out[v] = (cur, steps)
    return out


def _direct_families(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for w in list(parent):
        groups[find(w)].append(w)
    return {w: (min(g), len(g)) for g in groups.values() for w in g}


def _clean(pairs):
    out = set()
    for v, c, _ in pairs:
        v, c = v.strip().lower(), c.strip().lower()
        if v and c and v != c:
            out.add((v, c))
    return sorted(out)


def test_hand_made_variants(spark, tmp_path):
    folder = write_corpus(spark, str(tmp_path / "t"), {"/corpus/a/x.txt": ["alpha"]}, variants=PAIRS)
    chains = {r["variant"]: (r["canonical"], r["steps"]) for r in lists.resolve_variant_chains(spark, folder).collect()}
    assert chains["running"] == ("run", 2)
    assert chains["ran"] == ("run", 1)
    assert chains["a1"] == ("a1", 2) and chains["b1"] == ("a1", 2) and chains["x1"] == ("a1", 3)
    assert chains["colour"] == ("color", 1)
    assert "same" not in chains
    fams = {r["word"]: (r["family"], r["size"]) for r in lists.variant_groups(spark, folder).collect()}
    assert fams["colr"] == ("color", 3) and fams["colour"] == ("color", 3)
    assert fams["x1"] == ("a1", 3)


def test_real_table_against_direct_walks(spark):
    folder = tables("sf0.01")
    raw = [(r["variant"], r["canonical"], r["lang"]) for r in spark.read.parquet(f"{folder}/word_variants.parquet").collect()]
    pairs = _clean([(v or "", c or "", lang) for v, c, lang in raw])
    chains = {r["variant"]: (r["canonical"], r["steps"]) for r in lists.resolve_variant_chains(spark, folder).collect()}
    assert chains == _direct_chains(pairs)
    fams = {r["word"]: (r["family"], r["size"]) for r in lists.variant_groups(spark, folder).collect()}
    assert fams == _direct_families(pairs)
