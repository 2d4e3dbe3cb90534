"""Operators that judge or change one text at a time.  All texts, values and pages are made up for the tests."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimspark.llm import interactions, licenses, line_labels, main_text, pseudonyms, signals

PROSE = "The river rose slowly, and the town moved its boats before the first light came over the hills. " * 2


def docs_of(spark, texts):
    """Documents with a clashing extra column."""
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string")


class TestPseudonyms:
    def renewed(self, spark, *texts):
        docs = docs_of(spark, texts)
        return [tuple(r.p) for r in docs.select("doc_id", pseudonyms.pseudonymised(F.col("text"), "a key").alias("p")).orderBy("doc_id").collect()]

    def test_equal_values_stay_linked_however_written(self, spark):
        (a, n), (b, _) = self.renewed(spark, "pay 4111111111111111 now", "card 4111 1111 1111 1111.")
        assert n == 1
        assert a.split()[1] == b[5:-1].replace(" ", "") != "4111111111111111"

    def test_card_keeps_valid_check_digit_and_invalid_number_stays(self, spark):
        (text, _), (same, none) = self.renewed(spark, "4111111111111111", "4111111111111112")
        digits = [int(c) for c in reversed(text)]
        assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
        assert (same, none) == ("4111111111111112", 0)

    def test_card_beside_other_numbers(self, spark):
        card, other = "4111 1111 1111 1111", "5500 0000 0000 0004"  # made up for the test, like all numbers here
        ((new, _),), ((new_other, _),) = self.renewed(spark, card), self.renewed(spark, other)
        around = ["{} 12/27", "{} 123", "123 {}", "12/27 {}", "1234 {}", "12345 {} 2027", "12 27 {} 123", "{} 2027", "{} 212-555", "2027-{}"]
        found = self.renewed(spark, *[text.format(card) for text in around], f"{card} {other}", "4111111111111111 123")
        assert found == [(text.format(new), 1) for text in around] + [(f"{new} {new_other}", 2), (new.replace(" ", "") + " 123", 1)]

    def test_rows_of_cards_of_any_length(self, spark):
        cards = ["4111 1111 1111 1111", "5500 0000 0000 0004", "3400 0000 0000 009"]
        rows = [" ".join(cards[i % 3] for i in range(n)) for n in range(1, 31)]
        for n, (text, found) in enumerate(self.renewed(spark, *rows), start=1):
            assert found == n and not any(card in text for card in cards)
        ((text, found),) = self.renewed(spark, "No. 7-4111 1111 1111 1111 5th, AB12 4111 1111 1111 1111")
        assert found == 2 and "4111 1111" not in text

    def test_other_ways_to_write_dates_phones_and_accounts(self, spark):
        texts = ["31/12/1999", "12/31/1999", "1.2.2003", "+44 20 7946 0958", "+442079460958", "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"]
        found = self.renewed(spark, *[f"see {text}, or" for text in texts])
        for text, (new, n) in zip(texts, found):
            assert n == 1 and text not in new, text
        assert found[3][0].startswith("see +44 ") and len(found[3][0]) == len("see +44 20 7946 0958, or")
        account = found[5][0][4:-4].replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
        assert self.renewed(spark, "GB83 WEST 1234 5698 7654 32, 1/2/3, 40/50/1999") == [("GB83 WEST 1234 5698 7654 32, 1/2/3, 40/50/1999", 0)]

    def test_keys_give_different_pseudonyms(self, spark):
        text = docs_of(spark, ["4111 1111 1111 1111"])
        found = [pseudonyms.pseudonymise(text, key).first().text for key in ("one", "one", "two", None, None)]
        assert found[0] == found[1] and len(set(found)) == 4

    def test_formats_survive(self, spark):
        (text, n), = self.renewed(spark, "jo.77@mail.example.com +1 (212) 555-0100 10.0.0.255 1999-12-31 2023-02-30")
        mail, country, area, number, ip, day, no_day = text.split()
        assert n == 4 and mail.endswith("@mail.example.com") and mail[2] == "." and country == "+1"
        assert area[0] == "(" and number[3] == "-" and all(0 <= int(o) < 256 for o in ip.split("."))
        assert day.startswith("19") and np.datetime64(day) and no_day == "2023-02-30"

    def test_all_dates_of_a_century_map_to_different_dates(self, spark):
        days = spark.range(36525).select(F.date_add(F.lit("2000-01-01").cast("date"), F.col("id").cast("int")).cast("string").alias("text"))
        moved = days.select(pseudonyms.pseudonymised(F.col("text"), "a key")["text"].alias("t"))
        assert moved.distinct().count() == 36525
        assert moved.agg(F.min("t"), F.max("t")).first() == ("2000-01-01", "2099-12-31")

    def test_odd_rows(self, spark):
        long = "word " * 50_000
        assert self.renewed(spark, None, "", "a:b = 5.", long) == [(None, 0), ("", 0), ("a:b = 5.", 0), (long, 0)]


class TestLicenses:
    automata = {label: licenses.Automaton.compiled(t) for label, t in licenses.TEMPLATES.items()}

    def scan(self, text):
        return licenses.scan(text, self.automata)

    def test_phrase_places_and_labels(self):
        text = "One, two. Licensed under the Apache License, Version 2.0. See CC BY and cc-by!"
        assert self.scan(text) == (16, 3, 5, 14, "apache,cc-by", "apache,apache-2.0,cc-by", 1.0)

    def test_part_of_a_template_without_its_longest_word(self):
        made = {"x": licenses.Automaton.compiled("permission is granted to use the documentation")}
        assert licenses.scan("Permission is granted to use it", made)[-1] == pytest.approx(5 / 7)

    def test_optional_and_replaceable_regions(self):
        made = {"x": licenses.Automaton.compiled("neither the name of {2} nor [any of] its friends")}
        for text, score in [
            ("neither the name of acme nor its friends", 1),
            ("neither the name of acme corp nor any of its friends", 1),
            ("neither the name of nor its friends", 1),
            ("neither the name of acme corp inc nor its friends", 4 / 7),
            ("neither the name of acme nor any its friends", 5 / 7),
        ]:
            assert licenses.scan(text, made)[-1] == pytest.approx(score), text

    def test_odd_rows(self, spark):
        assert self.scan(None) == self.scan("") == (0, 0, None, None, "", "", 0.0)
        found = licenses.with_licenses(docs_of(spark, [None, "mit license"])).orderBy("doc_id").select("license.*").collect()
        assert found[0].first_word is None and found[1].base_labels == "mit" and found[1].first_word == 0


class TestMainText:
    def test_surroundings_go_and_article_stays(self):
        page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><a href=/>Home</a></nav>
            <div class="cookie-notice"><p>We use cookies, really, many, many.</p></div>
            <div id=content><h1>Title &amp; more</h1><p>{PROSE}<p>Second<br>line,&nbsp;<a href=x>linked</a>.</p>
            <script>var a = "<p>no</p>";</script><form><p>Search</p></form></div>
            <div class="sidebar"><p>{PROSE}</p></div>
            <section id="comments"><p>{PROSE}{PROSE}</p></section><footer>&copy; us</footer></body></html>"""
        assert main_text.main_text(page) == f"Title & more\n\n{PROSE.strip()}\n\nSecond line, linked."

    def test_article_header_is_kept(self):
        page = f"<body><article><header><h1>Title</h1></header><p>{PROSE}</p></article></body>"
        assert main_text.main_text(page).startswith("Title\n\nThe river")

    @pytest.mark.parametrize("tag", ["article", "main"])
    def test_nested_and_uneven_sections_are_kept(self, tag):
        long, short = f"<p>{PROSE}{PROSE}</p>" * 9, "<p>Short end.</p>"
        for inner in (
            f"<section><div>{long}</div></section><section><div>{short}</div></section>",
            f"<section>{long}</section><section>{short}</section>",
            f"<div><div><section><div>{long}</div></section></div></div><div><div>{short}</div></div>",
        ):
            page = f"<body><div><{tag}><header><h1>Title</h1></header><nav>Menu</nav>{inner}</{tag}></div><footer>us</footer></body>"
            assert main_text.main_text(page).split("\n\n") == ["Title", *[(PROSE + PROSE).strip()] * 9, "Short end."]

    def test_valid_pages_keep_their_article(self):
        text = PROSE.strip()
        for page in (
            f"<html><head><title>T</title><meta charset=utf-8><body><p>{PROSE}</p>",
            f"<head><title>T</title><div><p>{PROSE}</p></div>",
            f"<body><form action=/><div><p>{PROSE}</p></div></form></body>",
            f"<body><form><p>Search</p></form><div><p>{PROSE}</p></div></body>",
            f"<body><div class='content has-sidebar'><p>{PROSE}</p></div></body>",
        ):
            assert main_text.main_text(page) == text
        titled = f"<body><div class=top><h1>Title</h1></div><div><p>{PROSE}</p><p>{PROSE}</p></div></body>"
        assert main_text.main_text(titled) == f"Title\n\n{text}\n\n{text}"

    def test_comments_sidebars_and_adverts_in_an_article_go(self):
        extra = "Nice, really, very nice, thank you, all. " * 3
        for part in (
            f"<div class='post-comments'><p>{extra}</p></div>",
            f"<div class='sidebar-content'><p>{extra}</p></div>",
            f"<article class='comment'><p>{extra}</p></article>",
            f"<p><span class='ad'>Buy <b>now</b></span></p>",
        ):
            assert main_text.main_text(f"<article><p>{PROSE}</p>{part}</article>") == PROSE.strip(), part

    def test_pages_through_the_query(self, spark, tmp_path):
        rows = [(1, "u", f"<p>{PROSE}", "x"), (1, "u", f"<p>{PROSE}", "x"), (2, None, None, "y"), (3, "v", "", None)]
        pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
        pages.write.parquet(f"{tmp_path}/pages.parquet")
        found = sorted(map(tuple, main_text.page_texts(spark, str(tmp_path)).collect()), key=str)
        assert found == [(1, "u", PROSE.strip(), len(PROSE.strip()))] * 2 + [(2, None, "", 0), (3, "v", "", 0)]

    def test_work_grows_with_the_page_not_with_its_depth(self):
        began = time.process_time()
        assert main_text.main_text("<div><i>a</i></b>" * 50_000) != ""
        assert time.process_time() - began < 10

    def test_odd_rows(self):
        assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<nav>x</nav>") == ""
        assert main_text.main_text("plain & simple") == "plain & simple"
        assert main_text.main_text("<p>cut <b>off") == "cut off"
        deep = "<div>" * 3000 + "deep"
        assert main_text.main_text(deep) == "deep"


class TestLineLabels:
    field = line_labels.LineField.prior()

    def test_counts(self):
        text = "a b c\na b c\n\n a b c\n# é"
        words, chars, symbols, lines, repeated, failed, kept, _ = line_labels.assess(text, self.field)
        assert (words, chars, symbols, lines, repeated, failed, kept) == (11, 11, 1, 1, 9, True, False)

    def test_decoding_is_the_best_labelling(self):
        field = line_labels.LineField(np.ones(len(signals.NAMES)), -0.3, 0.7)
        for seed in range(30):
            lines = np.random.default_rng(seed).normal(0, 0.5, (6, len(signals.NAMES))).tolist()

            def total(labels):
                own = sum(sum(line) - 0.3 for line, label in zip(lines, labels) if label)
                return own + 0.7 * sum(a == b for a, b in zip(labels, labels[1:]))

            every = [[n >> i & 1 for i in range(6)] for n in range(64)]
            assert total(field.decode(lines)) == pytest.approx(max(map(total, every)))

    def test_training_separates_and_survives_no_labels(self):
        prose, litter = signals.measure(PROSE.encode()), signals.measure(b"buy*** now*** $$$ ")
        trained = line_labels.fit([([prose] * 3, 1), ([litter] * 3, 0)] * 5)
        assert trained.decode([prose, prose, litter, litter, litter]) == [1, 1, 0, 0, 0]
        assert line_labels.fit([]).decode([prose]) == [1]

    def test_odd_rows(self, spark):
        judged = line_labels.with_line_quality(docs_of(spark, [None, "", PROSE * 20]), self.field)
        rows = judged.orderBy("doc_id").select("line_quality.*").collect()
        assert rows[0] == rows[1] and rows[0].n_words == 0 and rows[0].base_failed and not rows[0].kept
        assert rows[2].base_failed  # the same sentence over and over


class TestAdditiveModel:
    def test_held_out_accuracy(self, spark, sf001):
        labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality is not null")
        scored = interactions.document_quality(spark, sf001).where("held_out").join(labels, "doc_id")
        right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
        assert right > 0.95

    def test_pair_table_learns_an_interaction(self):
        random = np.random.default_rng(1)
        x = np.zeros((4000, len(signals.NAMES)))
        x[:, :2] = random.random((4000, 2))
        y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)  # neither measure tells anything alone
        model = interactions.fit(x[:3000], y[:3000])
        assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9

    def test_without_labels(self):
        model = interactions.fit(np.zeros((0, len(signals.NAMES))), np.zeros(0))
        assert model.score(np.zeros((2, len(signals.NAMES)))).tolist() == [0.5, 0.5]
