"""Quality counts against plain Python."""

import random
import re

from signalframe.llm.quality_rules import apply_rules


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, cover = {}, set()
    for i in range(len(words) - 2):
        seen.setdefault(tuple(words[i:i + 3]), []).append(i)
    for at in seen.values():
        if len(at) > 1:
            cover |= {j for i in at for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(cover))


def test_counts(spark):
    pick = random.Random(2)
    line = lambda v: " ".join(pick.choice(["w%d" % pick.randrange(v), "é|x", "The", "#"]) for _ in range(pick.randrange(1, 12)))
    texts = ["\n".join(line(pick.choice([2, 30, 400])) for _ in range(pick.randrange(1, 40))) for _ in range(80)]
    texts += [None, "", " \n\t", "a", "a b", "a b c", "a b c a b c", "a " * 4000, "x\r\nx\r\n\x0bx", "a a a a", "  b", "𝒳 y z"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x")], "doc_id bigint, text string, words string")
    got = apply_rules(docs).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        want = plain(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, texts[r.doc_id]
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)


def test_verdict(spark):
    prose = " ".join(f"the river{i} runs{i} to" for i in range(30))
    docs = spark.createDataFrame([(1, prose), (2, prose.upper()), (3, prose.replace(" ", " | ")), (4, " ".join(f"x{i}" for i in range(90)))], "doc_id bigint, text string")
    assert {r.doc_id for r in apply_rules(docs).where("kept").collect()} == {1}
    assert apply_rules(docs.limit(0)).collect() == []
