import random

from pyspark.sql import functions as F

from souk.llm.line_dedup import drop_repeated_lines


def brute_force(rows, run_words):
    """Marks every later pair of lines, and every later long line, by a dictionary of all before."""
    seen, out = set(), {}
    for doc_id, text in sorted(r for r in rows if r[0] is not None):
        lines = (text or "").split("\n")
        filled = [(p, line.strip(" ").lower()) for p, line in enumerate(lines) if line.strip(" ")]
        marked = set()
        for i in range(len(filled)):
            for size in (1, 2):
                part = tuple(line for _, line in filled[i : i + size])
                if len(part) < size or size == 1 and len(part[0].split()) < run_words:
                    continue
                if part in seen:
                    marked.update(range(i, i + size))
                seen.add(part)
        removed, run = set(), []
        for i in range(len(filled) + 1):
            if i in marked:
                run.append(i)
            else:
                if sum(len(filled[j][1].split()) for j in run) >= run_words:
                    removed |= {filled[j][0] for j in run}
                run = []
        kept = None if text is None else "\n".join(line for p, line in enumerate(lines) if p not in removed)
        out[doc_id] = (kept, len(removed))
    return out


def test_matches_brute_force(documents):
    rng = random.Random(21)
    pool = [" ".join(f"v{rng.randrange(90)}" for _ in range(rng.choice([1, 4, 9, 25]))) for _ in range(40)]
    rows = []
    for i in range(80):
        lines = [rng.choice(pool + ["", " "]) if rng.random() < 0.4 else f"own line {rng.random()}" for _ in range(12)]
        at = rng.randrange(30)
        lines[4:4] = pool[at : at + rng.choice([0, 2, 6])]
        rows.append((i, "\n".join(x.upper() if rng.random() < 0.1 else x for x in lines)))
    rows += [(200, None), (201, ""), (202, "\n\n"), (203, pool[0])]
    out = drop_repeated_lines(documents(rows, places=F.lit(1), key=F.lit("x")), run_words=20).collect()
    want = brute_force(rows, 20)
    assert sum(n for _, n in want.values()) > 100
    assert {r.doc_id: (r.text, r.removed) for r in out} == want


def test_rows_without_id_and_empty_table(documents):
    long = " ".join(["word"] * 60)
    out = drop_repeated_lines(documents([(None, long), (1, long), (2, long)])).collect()
    assert {r.doc_id: r.text for r in out} == {None: long, 1: long, 2: ""}
    assert drop_repeated_lines(documents([])).count() == 0
