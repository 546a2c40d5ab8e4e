"""Token measures against a plain version, and verdicts on clean and wrongly decoded text in many scripts."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from couponlens.llm.fertility import measure_quality
from tests.llm.brute import words

# The same made-up sentences in several languages and scripts.
PROSE = {
    "en": "The river runs slowly through the old town, and people walk along its banks in the evening. In winter the market moves indoors, where farmers sell bread, cheese and honey.",
    "ru": "Река медленно течёт через старый город, и по вечерам люди гуляют по её берегам. Зимой рынок переезжает в помещение, где крестьяне продают хлеб, сыр и мёд.",
    "uk": "Річка повільно тече через старе місто, і вечорами люди гуляють її берегами. Взимку ринок переїжджає в приміщення, де селяни продають хліб, сир і мед.",
    "el": "Το ποτάμι κυλά αργά μέσα από την παλιά πόλη και οι άνθρωποι περπατούν το βράδυ στις όχθες του. Τον χειμώνα η αγορά μεταφέρεται σε κλειστό χώρο, όπου πωλούν ψωμί, τυρί και μέλι.",
    "ar": "يجري النهر ببطء عبر المدينة القديمة، ويتمشى الناس على ضفافه في المساء. وفي الشتاء ينتقل السوق إلى الداخل حيث يبيع المزارعون الخبز والجبن والعسل.",
    "he": "הנהר זורם לאט דרך העיר העתיקה, ואנשים מטיילים על גדותיו בערב. בחורף השוק עובר פנימה, ושם מוכרים האיכרים לחם, גבינה ודבש.",
    "hi": "नदी पुराने शहर से धीरे-धीरे बहती है और लोग शाम को उसके किनारे टहलते हैं। सर्दियों में बाज़ार अंदर चला जाता है, जहाँ किसान रोटी, पनीर और शहद बेचते हैं।",
    "th": "แม่น้ำไหลผ่านเมืองเก่าอย่างช้าๆ และผู้คนเดินเล่นริมฝั่งในตอนเย็น ในฤดูหนาวตลาดจะย้ายเข้าไปในอาคาร ซึ่งชาวนาขายขนมปัง ชีส และน้ำผึ้ง",
    "zh": "河水缓缓流过老城，傍晚人们沿着河岸散步。冬天，集市搬到室内，农民在那里出售面包、奶酪和蜂蜜。",
    "ja": "川は古い町をゆっくりと流れ、夕方になると人々が岸辺を散歩します。冬になると市場は屋内に移り、農家の人たちがパンやチーズや蜂蜜を売ります。",
    "ko": "강은 오래된 마을을 천천히 흐르고, 저녁이면 사람들이 강둑을 따라 산책한다. 겨울에는 시장이 실내로 옮겨지고, 농부들이 빵과 치즈와 꿀을 판다.",
    "pl": "Rzeka płynie powoli przez stare miasto, a wieczorem ludzie spacerują jej brzegami. Zimą targ przenosi się do środka, gdzie rolnicy sprzedają chleb, ser i miód.",
    "vi": "Dòng sông chảy chậm qua khu phố cổ, và buổi tối mọi người đi dạo dọc bờ sông. Vào mùa đông, chợ chuyển vào trong nhà, nơi nông dân bán bánh mì, phô mai và mật ong.",
    "hy": "Գետը դանդաղ հոսում է հին քաղաքի միջով, և մարդիկ երեկոյան զբոսնում են նրա ափերին։",
    "ka": "მდინარე ნელა მიედინება ძველ ქალაქში და ხალხი საღამოს მის ნაპირებზე სეირნობს.",
}
SCHEMA = "doc_id long, text string, lang string, kept string"


def measures(spark, texts: list[str | None], lang: str | None = None) -> list:
    docs = spark.createDataFrame([(i, text, lang, "x") for i, text in enumerate(texts)], SCHEMA)
    return sorted(measure_quality(docs).collect())


def test_token_measures_equal_a_plain_version(spark):
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [*PROSE.values(), "a", "# #", "𝕏𝕏 ok"]
    for text, row in zip(texts, measures(spark, texts)):
        ids = [i for word in words(text) for i in model.encode(word)]
        share = [n / len(ids) for n in Counter(ids).values()]
        assert row["chars_per_token"] == pytest.approx(sum(map(len, words(text))) / len(ids))
        assert row["byte_share"] == pytest.approx(sum(map(model.is_byte, ids)) / len(ids))
        assert row["token_entropy"] == pytest.approx(-sum(x * math.log2(x) for x in share))


def test_clean_text_of_any_script_is_kept(spark):
    spaced = {k: text.replace("，", "， ").replace("、", "、 ") for k, text in PROSE.items()}
    # Enough words for the count of words, also where the script has few spaces.
    texts = [" ".join([text, *text.split()[::-1]]) if len(text.split()) < 10 else text for text in spaced.values()]
    for name, row in zip(PROSE, measures(spark, texts)):
        assert row["kept"] or row["base_failed"], name


@pytest.mark.parametrize("written, read", [("utf-8", "latin-1"), ("utf-8", "cp866")])
def test_wrongly_decoded_text_is_rejected(spark, written, read):
    names = ["ru", "uk", "el", "ar", "he", "hi"]
    texts = [PROSE[name].encode(written).decode(read, "ignore") for name in names]
    assert not any(row["kept"] for row in measures(spark, texts))


def test_empty_and_repeated_rows(spark):
    assert [r["kept"] for r in measures(spark, [None, "", " "])] == [False] * 3
    docs = spark.createDataFrame([(1, PROSE["en"], "en", "x")] * 3, SCHEMA)
    assert len(set(measure_quality(docs).collect())) == 1 and measure_quality(docs).count() == 3
    assert measure_quality(docs.limit(0)).count() == 0
