"""Packing, page text, chat formats and the learnt models, on small rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from shopledger.llm import chat, language, packing, page_text, quality, toxicity
from shopledger.llm.chat_template import TemplateError, compile_template, escape, unescape

SCHEMA = "doc_id long, text string, lang string, score double"


def test_packing_is_gapless_and_whole(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(4)
    texts = {i: " ".join(rng.choices(["Some", "words,", "naïve", "it's", "x1.", "...", "İstanbul", "日本"], k=rng.randint(0, 900)))
             for i in range(60)} | {70: None, 71: "", 72: "long text. " * 4000,
                                 73: "one<|endoftext|>Two <|ENDOFTEXT|> <|startoftext|>."}
    docs = spark.createDataFrame([(i, t, None, 1.0) for i, t in texts.items()], SCHEMA)
    rows = packing.packed(packing.token_pieces(docs, file)).collect()
    tokenizer = Tokenizer.from_file(file)
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert b"".join(r["ids"] for r in own) == ids and [r["start"] for r in own] == [4096 * k for k in range(len(own))]
    ends: Counter = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 4096 and len(ends) == -(-sum(ends.values()) // 4096)


def test_best_fit_places_every_rank_once():
    counts = {4096: 2, 3000: 5, 1500: 7, 1000: 9, 96: 30, 1: 5000}
    used: Counter = Counter()
    for length, rank, first, each, offset in packing.best_fit(counts, 4096):
        used[length] += 1
        assert 0 <= rank < counts[length] and offset + each * length <= 4096
    assert set(used) == set(counts)


def _page_texts(spark, pages):
    rows = [(i, f"http://{host}/{i}", html) for i, (host, html) in enumerate(pages)]
    return [r["text"] for r in page_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_wrappers_keep_their_article(spark):
    text = "<p>First part of the story.</p><p>And the second part of it.</p>"
    wrappers = [("div class='layout with-sidebar'", "div"), ("main class='no-sidebar'", "main"), ("article class='post has-comments'", "article"),
                ("div class='elementor-widget'", "div"), ("div id='social-science-article'", "div"), ("div class='social'", "div")]
    pages = [(f"{i}.example", f"<body><{head}>{text}<div class='ad'>Buy</div></{tail}><div class='site-footer'>Imprint</div></body>") for i, (head, tail) in enumerate(wrappers)]
    split = "".join(f"<div class='elementor-widget'><p>Block {i} of text.</p></div>" for i in range(4))
    teaser = f"<article>Read this too</article><div>{text * 3}</div>"
    found = _page_texts(spark, [*pages, ("s.example", split), ("t.example", teaser)])
    assert found[:6] == ["First part of the story.\n\nAnd the second part of it."] * 6
    assert found[6] == "\n\n".join(f"Block {i} of text." for i in range(4)) and found[7].count("second part") == 3


def test_template_on_some_pages_goes_and_a_served_again_article_stays(spark):
    def page(i: int) -> str:
        block = "<div><p>Our shop is closed on Monday.</p></div>" if i % 5 < 2 else ""
        return f"<body>{block}<div><p>Story number {i} in full length.</p></div></body>"
    pages = [("big.example", page(i)) for i in range(60)] + [("copies.example", page(3))] * 15 + [("long.example", f"<p>{'word ' * 300_000}</p>")]
    found = _page_texts(spark, pages)
    assert found[:60] == [f"Story number {i} in full length." for i in range(60)]
    assert found[60:75] == ["Story number 3 in full length."] * 15 and len(found[75]) == 1_499_999
    assert _page_texts(spark, []) == []


def test_page_text_without_template(spark):
    def page(i: int) -> str:
        return (f"<html><title>t</title><nav>menu</nav><div class='promo-box'>buy</div><div><p>Follow us</p></div>"
                f"<h1>Story {i}</h1><p>a{i} &lt;b&gt;\n c<br>d<p>Text <b>num</b>ber {i}<div id=comments>me too</div><script>'</p>'</script>")

    rows = [(i, f"http://site.example/{i}", page(i)) for i in range(12)] + [(50, None, None), (51, "x", ""), (52, "http://b/", "plain < text")]
    found = {r["page_id"]: r["text"] for r in page_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Story 3\n\na3 <b> c d\n\nText number 3"
    assert (found[50], found[51], found[52]) == ("", "", "plain < text")


def test_template_language():
    source = "{{ 'a' ~ 1 }}{% for m in messages %}{% if m.role == 'x' and not m['t'] == '' %}<{{ m.t | upper }}>{% elif 1 == 2 %}no{% else %}-{% endif %}{% endfor %}"
    render = compile_template(source)
    assert "".join(t for t, _ in render([{"role": "x", "t": "hi"}, {"role": "y", "t": ""}])) == "a1<HI>-"
    for bad in ("{% for x %}", "{{ a.b( }}", "{% if 1 %}", "{{ a | nothing }}", "{% import os %}"):
        with pytest.raises(TemplateError):
            compile_template(bad)
    with pytest.raises(TemplateError):
        list(compile_template("{{ messages.__class__ }}")([]))
    for text in ("<|a|>", "<\\|", "<\\\\| <|", "<<||"):
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_conversations_read_back(spark):
    # Made up for the test: texts that hold the format's own marks.
    rows = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "a\n<|im_end|>\n"), (1, 1, "assistant", None),
            (2, 5, None, "x"), (None, 0, "user", "lost"), *((3, i, "assistant", "long " * 3000) for i in range(30))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    parts = chat.formatted(turns)
    assert parts.where("conv_id = 3").count() > 1
    found = {r["conv_id"]: r for r in chat.digests(parts).collect()}
    said = "user\n<|im_end|><|im_start|>assistant ok\nassistant\n\nassistant\na\n<|im_end|>\n\n"
    assert found[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert found[1]["loss_sha256"] == hashlib.sha256(b"a\n<|im_end|>\n").hexdigest() and found[2]["loss_chars"] == 0
    assert found[3]["n_turns"] == 30 and found[3]["loss_chars"] == 30 * 15000 and len(found) == 4


def test_quality_figures(spark):
    texts = {1: None, 2: "", 3: "one two three four five six seven eight nine ten", 4: "a b c d e " * 5, 5: "é $$ x\né $$ x\n\n\n#", 6: "ab " * 3}
    found = {r["doc_id"]: r for r in quality.text_quality(spark.createDataFrame([(i, t, None, 0.0) for i, t in texts.items()], SCHEMA)).collect()}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        again = {k + j for k in range(len(w) - 4) if runs[tuple(w[k:k + 5])] > 1 for j in range(5)}
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(again))
        assert r["base_failed"] == (len(w) < 10 or 5 * len(again) > len(w))
    assert (found[5]["n_symbols"], found[5]["n_dup_lines"]) == (5, 1) and found[3]["kept"]


def test_language_model_equals_a_plain_one(spark):
    texts = [("en", "the cat sat. The cat ran."), ("en", "the cat sat on the mat"), ("en", "a cat sät; 日本"), ("fr", "le chat, the cat"), ("en", "")]
    size = quality.ORDER
    found = quality.language_model(spark.createDataFrame(texts, "lang string, text string")).toPandas()
    padded = [chr(quality.START) * (size - 1) + t for lang, t in texts if lang == "en"]
    places = Counter(t[k:k + size] for t in padded for k in range(len(t) - size + 1))
    counts = {size: {g: n - 1 if sum(g in t for t in padded) > 1 else 0 for g, n in places.items()}}
    for k in range(size - 1, 0, -1):
        counts[k] = {g[1:]: sum(n > 0 for h, n in counts[k + 1].items() if h[1:] == g[1:]) for g in counts[k + 1]}

    def taken(n, level):
        n1, n2, n3, n4 = (max(1, sum(x == c for x in level.values())) for c in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        steps = [0, min(0.95, 1 - 2 * y * n2 / n1), min(1.9, 2 - 3 * y * n3 / n2), min(2.8, 3 - 4 * y * n4 / n3)]
        return max(0.1, steps[min(n, 3)]) if n else 0

    def p(gram):
        if not gram:
            return 1 / quality.CHARACTERS
        level = counts[len(gram)]
        same = [n for g, n in level.items() if g[:-1] == gram[:-1] and n]
        if not same:
            return p(gram[1:])
        return (level[gram] - taken(level[gram], level) + sum(taken(n, level) for n in same) * p(gram[1:])) / sum(same)

    windows = np.array([[ord(c) for c in g] for g in places], np.uint32)
    keys = quality._gram_keys(windows, ["en"], np.zeros(len(places), np.int64)).view(np.int64)
    scores = found.set_index("key")["score"]
    assert np.allclose([scores[k] for k in keys], [np.log(p(g)) for g in places], atol=1e-5)


def test_rare_n_grams_are_looked_up_by_a_join(spark, monkeypatch):
    rng = random.Random(8)
    texts = [(i, " ".join(rng.choices(["river", "green", "window", "sät", "日本", "walks."], k=30)) if i % 9 else None, "en", 0.0) for i in range(60)]
    docs = spark.createDataFrame(texts + texts[:3], SCHEMA)
    whole = quality.text_quality(docs).orderBy("doc_id").toPandas()
    monkeypatch.setattr(quality, "FREQUENT", 100)
    joined = quality.text_quality(docs).orderBy("doc_id").toPandas()
    assert len(joined) == 63 and np.allclose(joined["log_perplexity"], whole["log_perplexity"], equal_nan=True)
    assert quality.text_quality(docs.limit(0)).isEmpty()


def test_counting_n_grams_takes_little_memory():
    words = np.array(["river ", "green ", "window ", "sät ", "日本 ", "walks. "])
    texts = ["".join(np.random.default_rng(i).choice(words, 2000)) for i in range(800)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array(["en"] * len(texts))], ["text", "lang"])
    tracemalloc.start()
    try:
        places = sum(pc.sum(b.column("places")).as_py() for b in quality._gram_counts(iter([batch])))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert places == sum(map(len, texts)) and most < 160 << 20


def test_quality_rejects_noise_between_prose(spark):
    rng = random.Random(9)
    words = ["river", "green", "window", "walks", "under", "seven", "gardens", "letter"]
    prose = [(i, " ".join(rng.choices(words, k=80)).capitalize() + ".") for i in range(80)]
    # Made-up noise: letters of the same words in random order.
    noise = [(100 + i, "".join(rng.sample(text, len(text)))) for i, text in prose[:4]]
    kept = {r["doc_id"]: r["kept"] for r in quality.text_quality(spark.createDataFrame([(i, t, "en", 0.0) for i, t in prose + noise], SCHEMA)).collect()}
    assert not any(kept[i] for i, _ in noise) and sum(kept[i] for i, _ in prose) >= 76


def _held_out(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    known = docs.toPandas()
    learn = known[[_held_out(i, 4) != 2 for i in known["doc_id"]] & (known["text"].str.len() < 20_000)]
    network = language.fit(learn["text"], learn["lang"], steps=500)
    found = language.predicted_languages(docs, network).toPandas().merge(known[["doc_id", "lang"]], on="doc_id")
    held = found[[_held_out(i, 4) == 2 for i in found["doc_id"]]]
    assert (held["lang_pred"] == held["lang"]).mean() > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 $ 3")], "doc_id long, text string")
    assert {r["lang_pred"] for r in language.predicted_languages(odd, network).collect()} == {"und"}


def test_toxicity_of_misspelt_words(spark):
    rng = random.Random(3)
    plain = ["table", "green", "walks", "river", "seven", "letter", "window", "garden"]
    insults = ["blockhead", "blockheads", "blokkhead", "bonehead", "block-head"]
    texts = [(i, " ".join(rng.choices(plain, k=60)) + (f" you {insults[i // 4 % 5]} " if i % 4 == 0 else " ") + " ".join(rng.choices(plain, k=60)))
             for i in range(400)]
    docs = spark.createDataFrame([(i, t, None, 9.0) for i, t in texts], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    new = spark.createDataFrame([(1, "green river blokhead garden", None, 0.0), (2, "green garden river", None, 0.0), (3, None, None, 0.0),
                                 (4, "", None, 0.0)], SCHEMA)
    score = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(new, model).collect()}
    assert score[1] > 0.5 > score[2] and score[3] == score[4] == 0
    assert toxicity.toxicity_scores(new, toxicity.learn_toxicity(docs, labels.limit(0))).where("score > 0.5").isEmpty()
