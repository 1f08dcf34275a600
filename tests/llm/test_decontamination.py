import re

from quayside.llm.decontamination import find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items):
    """Every run of ten words (all words of a shorter item) compared with every run of the document."""
    passages = {}
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for at in range(len(w) - n + 1 if n else 0):
            passages.setdefault(tuple(w[at:at + n]), set()).add(str(item))
    found = []
    for doc_id, text in docs:
        w, hit, names = words(text), set(), set()
        for passage, of in passages.items():
            for at in range(len(w) - len(passage) + 1):
                if tuple(w[at:at + len(passage)]) == passage:
                    hit |= {*range(at, at + len(passage))}
                    names |= of
        found.append((doc_id, len(w), sorted(hit), sorted(names)))
    return sorted(found, key=str)


def test_equals_a_comparison_of_all_runs(spark):
    long = " ".join(f"word{i}" for i in range(30))
    items = [(1, long), (2, "Short item"), (3, "word3 word4 " + long[60:200]), (4, None), (5, "..."), (2, "Short item"), (10, "eins zwei drei Éa fünf")]
    docs = [(1, "before, " + long.upper() + " after it"), (2, " ".join(long.split()[5:14])), (3, " ".join(long.split()[5:15])),
            (4, "a short ITEM; short item short item"), (5, None), (6, ""), (7, "?!"), (1, "before, " + long), (None, "x short-item"),
            (8, "eins zwei drei éa fünf"), (9, "eins zwei drei Éa fünf " * 3000 + long), (10, "same same same " * 40)]
    docs_df = spark.createDataFrame([(d, t, "extra") for d, t in docs], "doc_id long, text string, items string")
    found = [(r.doc_id, r.n_words, [i for s in r.spans for i in range(s.start, s.end)], r["items"])
             for r in find_passages(docs_df, spark.createDataFrame(items, "item_id long, text string")).collect()]
    assert sorted(found, key=str) == expected(docs, items)


def test_stretches_are_apart(spark):
    docs = spark.createDataFrame([(1, "a b x a b a b y a")], "doc_id long, text string")
    row = find_passages(docs, spark.createDataFrame([(7, "a b")], "item_id long, text string")).first()
    assert [tuple(s) for s in row.spans] == [(0, 2), (3, 7)] and row["items"] == ["7"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_passages(docs, items).collect()] == [(1, 2, [], [])]
    assert find_passages(docs.limit(0), items).count() == 0
