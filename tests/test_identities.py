import random
import unicodedata
from itertools import combinations

from tillroll.layout import CUSTOMER_SCHEMA
from tillroll.operators import customer_identities


def _plain(name):
    letters = unicodedata.normalize("NFD", (name or "").lower())
    return " ".join("".join(c for c in letters if not unicodedata.combining(c)).split())


def _edits(one, other):
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        row, above = [i], row
        for j, b in enumerate(other, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
    return row[-1]


def _same(one, other):
    mails = [(r[3] or "").strip(" ").lower() for r in (one, other)]
    names = [_plain(r[1]) for r in (one, other)]
    agree = [
        one[2] is not None and one[2] == other[2],
        mails[0] == mails[1] and "@" in mails[0],
        all(names) and _edits(*names) <= 2,
    ]
    return sum(agree) >= 2


def _persons(rows):
    """Every pair of rows compared, and keys joined until nothing changes."""
    person = {r[0]: r[0] for r in rows if r[0] is not None}
    pairs = [(a[0], b[0]) for a, b in combinations([r for r in rows if r[0] is not None], 2) if a[0] != b[0] and _same(a, b)]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            least = min(person[a], person[b])
            changed |= person[a] != least or person[b] != least
            person[a] = person[b] = least
    sizes = list(person.values())
    return {key: (least, sizes.count(least)) for key, least in person.items()}


def _found(spark, rows):
    got = customer_identities(spark.createDataFrame(rows, CUSTOMER_SCHEMA)).collect()
    found = {r.customer_id: (r.person_id, r.key_count) for r in got}
    assert len(found) == len(got)
    return found


def test_persons_equal_a_comparison_of_all_pairs(spark):
    # Made-up customers: short and long names with up to four typing errors, few dates and addresses.
    import datetime as dt

    draw = random.Random(5)
    names = ["", "Al", "Bo", "Ana", "José Conceição", "Maria  da Silva", "Zoé Brandão Neto", None]
    rows = []
    for key in range(160):
        name = draw.choice(names)
        for _ in range(draw.choice([0, 0, 1, 2, 2, 3, 4]) if name else 0):
            at = draw.randrange(len(name) + 1)
            name = name[:at] + draw.choice(["", "x", "é", "b"]) + name[at + draw.choice([0, 1]):]
        birth = draw.choice([None, *[dt.date(1980, 1, day) for day in range(1, 29)]])
        email = draw.choice([None, "sem-email", *[f" P{n}@Example.org " if n % 2 else f"p{n}@example.org" for n in range(24)]])
        rows += [(draw.choice([key, key, key // 2]), name, birth, email)] * draw.choice([1, 1, 2])
    rows.append((None, "Ana", dt.date(1980, 1, 1), "p2@example.org"))
    expected = _persons(rows)
    assert len({count for _, count in expected.values()}) > 2
    assert _found(spark, rows) == expected


def test_long_chains_and_widely_shared_values(spark):
    # Made-up customers: each shares a name and an address with the next; 300 share all but the name.
    import datetime as dt

    chain = []
    for key in range(40):
        chain += [(key, "Rui Prado", None, f"c{key}@example.org"), (key, "Rui Prado", None, f"c{key + 1}@example.org")]
    shared = [(1000 + key, f"{key:03d}" * 5, dt.date(1900, 1, 1), "loja@example.org") for key in range(300)]
    found = _found(spark, chain + shared)
    assert {found[key] for key in range(40)} == {(0, 40)}
    assert {found[key] for key in range(1000, 1300)} == {(1000, 300)}


def test_no_customers(spark):
    assert _found(spark, []) == {}
    assert _found(spark, [(None, "Ana", None, None), (7, None, None, None)]) == {7: (7, 1)}
