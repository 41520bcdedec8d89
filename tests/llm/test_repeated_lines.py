"""Removal of repeated lines against brute force, with an id that has two texts and a text of very many lines."""

from collections import Counter, defaultdict

from supportlens.llm.line_dedup import without_repeated_lines

SPACE = " \t\n\x0b\x0c\r"
A, B = "this line stands in many documents", "So does this one, with É and é in it"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def test_lines_match_brute_force(spark):
    many = "\n".join(f"line number {i} of a long text" for i in range(5000))
    rows = [(1, f"{A}\nown one\n{B}"), (2, f"x\n  {A.upper()}\t\n{A}\n"), (3, f"{B}\n{B}"), (4, f"{B}\r\n{A}"), (7, f"a\nb\n{A}\nc"), (7, f"{A}\nother text, same id"),
            (5, None), (6, ""), (None, A), (8, "short\nshort"), (9, "short"), (10, "short"), (20, many), (21, many), (22, many)]
    having = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            having[key(line)].add(i)

    def stays(i, line):
        owners = having[key(line)]
        return len(key(line)) < 20 or len(owners) < 3 or i == max(owners, key=lambda o: (o is not None, o))

    expected = Counter()
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if stays(i, line)]
        expected[i, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as at", "'x' as owner").repartition(4)
    out = without_repeated_lines(frame, "clean")
    assert out.columns == [*frame.columns, "clean"]
    assert Counter((r.doc_id, r.clean.text, r.clean.n_lines, r.clean.n_dropped) for r in out.collect()) == expected
    assert without_repeated_lines(frame.limit(0), "clean").count() == 0
