"""Repair of conversations against trying all edits. All turns are made up for these tests."""

import itertools
import random
import re

from shelfcast.llm import dialogue_repair as repair
from shelfcast.llm.ordered_text import digest_groups

ROWS = "conv_id long, turn long, role string, text string, place int, segment string"


def tried(turns):
    """The least (cost, edits) among all edits with up to two inserted turns at each gap."""
    gaps = ["", "I", "II"]
    best = None
    for edits in itertools.product("DKR", repeat=len(turns)):
        for inserted in itertools.product(gaps, repeat=len(turns) + 1):
            roles, cost, audit = "", 0, ""
            for i in range(len(turns) + 1):
                for _ in inserted[i]:
                    roles, cost, audit = roles + ("a" if roles.endswith("u") else "u"), cost + 3, audit + "I"
                if i == len(turns):
                    break
                role, fault = turns[i]
                if fault >= repair.BLANK and edits[i] != "D":
                    cost += 1000
                audit += edits[i]
                if edits[i] == "D":
                    cost += 4
                    continue
                roles += (role or "x") if edits[i] == "K" else "a" if roles.endswith("u") else "u"
                cost += 3 * (edits[i] == "R") + 3 * (fault == repair.TRUNCATED)
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def test_edits_are_the_cheapest_of_all():
    rng = random.Random(4)
    for size in (0, 1, 2, 3, 4, 4, 4):
        for _ in range(12):
            turns = [(rng.choice(["s", "u", "a", "a", "u", ""]), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(size)]
            assert repair.cheapest_edits(turns) == tried(turns), turns


def test_long_conversation_is_solved_in_segments(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(7, i // 2 * 3, rng.choice(["user", "assistant", "system", "tool"]), f"{rng.randint(0, 400)} {rng.choice('.!,')}") for i in range(900)]
    rows = sorted(set(rows), key=lambda r: r[1])
    data = spark.createDataFrame([(*r, 1, "x") for r in rows], ROWS)
    monkeypatch.setattr(repair, "SEGMENT", 60)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = repair.repair_conversations(data).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    report = found[0].report
    order = data.selectExpr("*", "unhex(sha2(cast(concat_ws(':', conv_id, length(role), role, text) as binary), 256)) as said").orderBy("turn", "role", "said").collect()
    seen, turns = set(), []
    for r in order:
        fault = repair.DUPLICATE if (r.role, r.text) in seen else repair.TRUNCATED if r.text[-1] == "," else repair.SOUND
        seen.add((r.role, r.text))
        turns.append((r.role[0] if r.role[0] in "sua" else "", fault))
    assert (report.cost, report.audit) == repair.cheapest_edits(turns)
    assert report.truncated == sum(f == repair.TRUNCATED for _, f in turns) and report.duplicate == sum(f == repair.DUPLICATE for _, f in turns)
    assert report.illegal == sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
    assert report.gaps == max(r.turn for r in order) + 1 - len({r.turn for r in order})
    roles = "".join(r.role[0] for r in found[1:])
    assert re.fullmatch("(s?(ua)+)?", roles) and [r.position for r in found] == list(range(len(found)))


def test_odd_rows(spark):
    long = "word " * 200_000 + "end."
    rows = [
        (1, None, "user", "Hi."), (1, 0, "user", "Hi."), (1, 5, None, "Yes."), (2, 1, "user", None), (2, 1, "user", None),
        (None, 1, "user", long), (None, 2, "assistant", "Ok!\n "), (3, 1, "user", "a b c"), (3, 2, "assistant", "x　"),
    ]
    data = spark.createDataFrame([(*r, 1, "x") for r in rows], ROWS)
    found = repair.repair_conversations(data).collect()
    reports = {r.conv_id: tuple(r.report) for r in found if r.position == 0}
    assert reports == {
        1: (4, 0, 1, 0, 2, 7, "KDR"), 2: (0, 2, 0, 0, 1, 8, "DD"), None: (0, 0, 0, 0, 0, 0, "KK"), 3: (0, 0, 0, 2, 0, 6, "KK"),
    }
    assert [(r.role, r.text) for r in found if r.conv_id is None and r.position] == [("user", long), ("assistant", "Ok!\n ")]
    assert [(r.role, r.text) for r in found if r.conv_id == 1 and r.position] == [("user", "Hi."), ("assistant", "Yes.")]
    assert repair.repair_conversations(data.limit(0)).count() == 0


def test_digests_cover_groups_across_batches(spark):
    import hashlib

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = spark.range(100).selectExpr("if(id < 90, id div 30, null) as g", "id", "cast(id as string) as t").coalesce(1)
        found = digest_groups(rows, "g", ["id"], {"all": rows.t, "even": rows.t.substr(3, 9)}).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = [(g, low, hashlib.sha256("".join(map(str, range(low, high))).encode()).hexdigest(), hashlib.sha256(b"").hexdigest()) for g, low, high in [(0, 0, 30), (1, 30, 60), (2, 60, 90), (None, 90, 100)]]
    assert [tuple(r) for r in found] == want
