import unicodedata
from collections import Counter

import pytest

from namebridge.functions.cleaning import Cleaning, normalize, with_clean_name
from namebridge.functions.transliteration import to_ascii
from namebridge.operators.decisions import SimilarityLinker
from namebridge.operators.index import BlockingIndex
from namebridge.operators.register import with_company_status
from namebridge.operators.tfidf import GramSettings
from namebridge.queries import cleaning, recall
from namebridge.sources.versions import Versions
from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    frame,
    get_physical_plan,
    random_texts,
    collect_rows,
)

CLEAN_NAMES = {
    None: "",
    "Müller GmbH": "muller",
    "Straßel & Co. KG": "strassel co",
    "A.B.C. Inc": "abc",
    "Vælö A/S": "vaelo",
    "Q.R. Zelmor": "qr zelmor",
    "Q.R.Zelmor": "qrzelmor",
    "Zelmor.com": "zelmor com",
    "K&T B. V.": "k t b v",
    "Spa Hotel Limited Edition": "hotel edition",
    "S.A.R.L.": "",
    "Bora-Bora_2 Ltd.": "bora bora_2",
    "Spa Zelmor Zelmor N.V.": "zelmor zelmor",
    "ΟΔΟΣ Й": "οδοσ й",
}


def cleaned(spark, names, transform):
    return frame(spark, [(name,) for name in names], "name string").select(
        "name", transform("name").alias("result")
    )


def test_cleans_known_examples(spark):
    assert_rows_equal(cleaned(spark, CLEAN_NAMES, Cleaning()), CLEAN_NAMES.items())


def test_cleaning_matches_reference_on_mixed_initials_accents_and_legal_forms(spark):
    fragments = [
        *"ab..//  sV_1é-ßİΣŀŉǄ",
        "\u0301",
        "\u093e",
        "‿",
        "²",
        "𐐀",
        "😀",
        "\n",
        " bv ",
        "kg",
    ]
    names = random_texts(fragments, 20_000, longest=12)
    assert_rows_equal(
        cleaned(spark, names, Cleaning()),
        [(name, brute_force.clean(name)) for name in names],
    )


def test_normalizes_all_latin_greek_and_cyrillic_characters(spark):
    characters = map(chr, [*range(1, 0x530), *range(0x1E00, 0x2200)])
    names = [
        f"{char}.b. x{char}"
        for char in characters
        if unicodedata.category(char) != "Cn"
    ]
    assert_rows_equal(
        cleaned(spark, names, normalize),
        [(name, brute_force.normalize(name)) for name in names],
    )


def test_long_runs_of_initials_are_not_truncated(spark):
    assert (
        collect_rows(cleaned(spark, ["x." * 100_000], Cleaning()))[0][1]
        == "x" * 100_000
    )


def test_drops_single_character_tokens_unless_result_would_be_empty(spark):
    expected = {
        "Zelmor B. V.": "zelmor",
        "q x": "q x",
        "𐐨 ab2 _ 7 ab2": "ab2 ab2",
        None: "",
    }
    assert_rows_equal(
        cleaned(spark, expected, Cleaning(drop_single_characters=True)),
        expected.items(),
    )


def test_legal_forms_are_configurable(spark):
    assert_rows_equal(
        cleaned(spark, ["Zelmor Kft. Ltd"], Cleaning(legal_forms=("kft",))),
        [("Zelmor Kft. Ltd", "zelmor ltd")],
    )


def test_cleaning_plan_has_no_python_udf_or_shuffle(spark, data_dir):
    plan = get_physical_plan(
        with_clean_name(spark.read.parquet(f"{data_dir}/companies.parquet"))
    )
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.startswith("*(1) Project")


@pytest.mark.parametrize("shortest, longest", [(3, 5), (4, 5), (1, 2), (6, 6)])
def test_ngrams_match_reference(spark, shortest, longest):
    names = ["", "a", "qx", "abc abc", "aaaaaaa b", "𐐨𐐩 я"]
    actual = collect_rows(cleaned(spark, names, GramSettings(shortest, longest).of))
    assert [Counter(grams) for _, grams in actual] == [
        brute_force.grams(name, shortest, longest) for name, _ in actual
    ]


def test_companies_with_duplicate_clean_names_are_all_ambiguous(spark):
    rows = [
        (1, "Zelmor Ltd"),
        (2, "ZELMOR Inc."),
        (3, "GmbH"),
        (4, None),
        (5, "Tarvik B.V."),
    ]
    statuses = with_company_status(
        with_clean_name(frame(spark, rows, "company_id bigint, name string"))
    )
    assert_rows_equal(
        statuses.select("company_id", "status"),
        enumerate(["ambiguous"] * 2 + ["empty"] * 2 + ["valid"], 1),
    )


def test_valid_and_invalid_companies_are_stored_in_separate_tables(
    spark, data_dir, tmp_path
):
    total = cleaning.validate_companies(spark, data_dir, str(tmp_path)).count()
    version = Versions(spark, f"{tmp_path}/register").current()
    assert_rows_equal(
        version.table("valid").frame.select("status").distinct(), [("valid",)]
    )
    assert_rows_equal(
        version.table("invalid").frame.select("status").distinct(),
        [("empty",), ("ambiguous",)],
    )
    assert version.table("valid").rows + version.table("invalid").rows == total


def test_transliterates_non_latin_scripts_and_symbols(spark):
    expected = {
        None: "",
        "Тарвик Холдинг B.V.": "tarvik holding",
        "ΖΈΛΜΟΡ Τραδινγ": "zelmor trading",
        "サクラ シガ": "sakura shiga",
        "ガラ": "gara",
        "Ｚｅｌｍｏｒ® ６٣": "zelmor r 63",
        "Tarvik™ № ²": "tarvik tm no 2",
        "Tarvik € Straße": "tarvik eur strasse",
        "한국": "hangug",
        "ジャパン キャノン ファナック": "japan kyanon fanakku",
        "マッチ ウィン ティー ｼﾞｬﾊﾟﾝ": "matchi win ti japan",
        "中国": "u4e2d u56fd",
        unicodedata.normalize("NFD", "Йод ジャパン ヴァ 한국"): "jod japan va hangug",
    }
    assert_rows_equal(
        cleaned(spark, expected, Cleaning(transliterate=True)), expected.items()
    )


def test_transliterates_all_characters_to_ascii_without_python_udf(spark):
    blocks = (
        "".join(map(chr, range(start, start + 256))) for start in range(0, 0x20100, 256)
    )
    names = frame(
        spark,
        [(block,) for block in blocks if not "\ud800" <= block < "\ue000"],
        "name string",
    )
    ascii_df = names.checkpoint().select(to_ascii("name"))
    assert all(
        text.isascii() for (text,) in collect_rows(ascii_df)
    ) and "Python" not in get_physical_plan(ascii_df)


def test_transliteration_leaves_ascii_names_unchanged(spark, data_dir):
    rows = collect_rows(
        cleaning.transliterate_all_scripts(spark, data_dir).select(
            "name", "name_clean", "name_ascii"
        )
    )
    assert all(name_ascii.isascii() for _, _, name_ascii in rows)
    assert all(
        name_ascii == name_clean
        for name, name_clean, name_ascii in rows
        if (name or "").isascii()
    )


def test_saved_index_with_transliteration_links_across_scripts(spark, tmp_path):
    register = frame(
        spark,
        [(1, "Tarvik Holding"), (2, "Zelmor Holding")],
        "company_id bigint, name string",
    )
    BlockingIndex.build(
        register, str(tmp_path), Cleaning(transliterate=True), GramSettings(min_df=1)
    )
    source = frame(
        spark,
        [(7, "Тарвик Холдинг"), (8, "ΖΕΛΜΟΡ Holding")],
        "test_index bigint, name string",
    )
    links = SimilarityLinker(BlockingIndex.load(spark, str(tmp_path))).link(source)
    assert_rows_equal(links.select("test_index", "company_id"), [(7, 1), (8, 2)])


def test_transliteration_report_baseline_equals_blocking_recall(spark, data_dir):
    variants = {
        variant: metrics
        for variant, _, *metrics in collect_rows(
            recall.transliteration_recall(spark, data_dir)
        )
    }
    assert variants.keys() == {"clean", "transliterated"}
    assert variants["clean"] == list(
        recall.blocking_recall(spark, data_dir).first()[1:]
    )
