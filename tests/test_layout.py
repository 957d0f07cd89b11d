"""Packed columns: validation, decoding, unpacking and encoding."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tests.builders import make_df, rows_of
from warmtrail import schemas
from warmtrail.formats import PARTNER_VISITS, STORED_VISITS
from warmtrail.functions.layout import Layout
from warmtrail.operators.packed import (
    validate_packed,
    decode_column,
    encode_column,
    unpack,
)

# Three nesting levels, a list in the middle of a record, and regex metacharacters as separators.
ORDERS = Layout(
    {
        "id": "bigint",
        "lines": Layout(
            {"item name": "string", "tags": Layout({"n": "int"}, "]", "'")}, ".", "\\"
        ),
        "note": "string",
    },
    list_separator="|",
    field_separator="&",
)

# Two-character separators whose individual characters may appear in string values.
PRICES = Layout(
    {"item": "string", "price": "double"}, list_separator="||", field_separator="=>"
)

TEXTS = st.text(
    st.characters(codec="utf-8", exclude_characters=STORED_VISITS.separators)
)
INTEGERS = st.integers(-(2**31), 2**31 - 1)
VIEWS = st.lists(st.tuples(TEXTS, INTEGERS, INTEGERS), max_size=3)
HISTORIES = st.lists(st.tuples(TEXTS, TEXTS, st.booleans(), VIEWS), max_size=3)


def reference_decode(text: str, layout: Layout) -> list[tuple]:
    """Decode with plain string methods; raises ValueError for malformed text."""
    trimmed = text.rstrip(layout.list_separator)
    records = []
    for record in trimmed.split(layout.list_separator) if trimmed else []:
        parts = record.split(layout.field_separator)
        if len(parts) < len(layout.fields) or any(parts[len(layout.fields) :]):
            raise ValueError(record)
        records.append(tuple(map(field_by_hand, parts, layout.fields.values())))
    return records


def field_by_hand(text: str, kind: str | Layout):
    if isinstance(kind, Layout):
        return reference_decode(text, kind)
    return text if kind == "string" else int(text)


def generate_corrupted_texts(text: str, layout: Layout) -> set[str]:
    """Generate synthetic corruptions by deleting, replacing or inserting one or two characters."""
    rng, variants = Random(1), {"", text}
    while len(variants) < 600:
        variant = text
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(variant) + 1)
            replacement = rng.choice([*layout.separators, "", "x", "4"])
            variant = (
                variant[:position]
                + replacement
                + variant[position + rng.randint(0, 1) :]
            )
        variants.add(variant)
    return variants


@pytest.mark.parametrize(
    "layout, text",
    [
        (PARTNER_VISITS, "d^c^p*1$*-2|^^|d^c^q*3"),
        (ORDERS, "9000000000&a\\1]2.b\\&n|2&&"),
    ],
)
def test_validation_and_decoding_match_reference_decoder(spark, layout, text):
    variants = generate_corrupted_texts(text, layout)
    expected = {}
    for variant in variants:
        try:
            expected[variant] = reference_decode(variant, layout)
        except ValueError:
            continue
    assert 50 < len(expected) < 550

    df = make_df(spark, zip(variants, variants), "key string, text string")
    valid_df = (
        validate_packed(df, "text", layout).filter("reason IS NULL").drop("reason")
    )
    assert (
        dict(decode_column(valid_df, "text", layout, "decoded").collect()) == expected
    )


@settings(max_examples=8, deadline=None, database=None)
@given(histories=st.lists(HISTORIES, min_size=8, max_size=12))
def test_encode_decode_round_trip(spark, histories):
    df = make_df(spark, enumerate(histories), f"key int, visits {schemas.VISITS}")
    packed_df = encode_column(df, "visits", STORED_VISITS, "text").select("key", "text")
    decoded_df = decode_column(packed_df, "text", STORED_VISITS, "visits")
    assert dict(decoded_df.collect()) == dict(enumerate(histories))


def test_round_trip_with_multichar_separators_and_doubles(spark):
    valid_items = [
        [],
        [("", 0.1)],
        [("|a|b=", -1e-7), (">\n", 3e300), ("c", float("inf"))],
    ]
    invalid_items = [[("a||b", 1.0)], [("a|", 1.0)], [("=>", 1.0)]]
    schema = "key int, items array<struct<item: string, price: double>>"
    df = make_df(spark, enumerate(valid_items + invalid_items), schema)
    encoded_df = encode_column(df, "items", PRICES, "text")
    assert rows_of(encoded_df.filter("reason = 'separator'"), "key") == [
        (3,),
        (4,),
        (5,),
    ]
    valid_df = validate_packed(encoded_df.select("key", "text"), "text", PRICES).filter(
        "reason IS NULL"
    )
    decoded_df = decode_column(valid_df.drop("reason"), "text", PRICES, "items")
    assert dict(decoded_df.collect()) == dict(enumerate(valid_items))


def test_accepts_trailing_multichar_separators_but_rejects_partial_ones(spark):
    texts = ["a=>1=>||||", "||", "a=>1|", "a=>1|||", "a=>1||||b=>2", "a=>1,5", "a=>"]
    validated_df = validate_packed(
        make_df(spark, enumerate(texts), "key int, text string"), "text", PRICES
    )
    decoded_df = decode_column(
        validated_df.filter("reason IS NULL"), "text", PRICES, "items"
    )
    assert rows_of(decoded_df, "key", "items") == [(0, [("a", 1.0)]), (1, [])]


def test_very_long_history_is_fully_validated(spark):
    large_visit = "d^c^" + "$".join(["/page*1"] * 50_000)
    history = "|".join([large_visit, *["d^c^/page*1"] * 50_000])
    df = make_df(
        spark, [(0, history), (1, history + "x"), (2, None)], "key int, text string"
    )
    validated_df = validate_packed(df, "text", PARTNER_VISITS)
    assert rows_of(validated_df, "key", "reason") == [
        (0, None),
        (1, "malformed"),
        (2, "null_value"),
    ]


def test_unpack_adds_positions_and_optionally_keeps_empty_lists(spark):
    df = make_df(
        spark, [(0, "d^c^p*1|e^^|"), (1, ""), (2, None)], "key int, text string"
    )
    expected = [(0, 0, "d", "c", "p*1"), (0, 1, "e", "", "")]
    assert rows_of(unpack(df, "text", PARTNER_VISITS, "pos")) == expected
    with_empty_df = unpack(df, "text", PARTNER_VISITS, "pos", keep_empty=True)
    assert rows_of(with_empty_df, "key", "pos") == [
        (0, 0),
        (0, 1),
        (1, None),
        (2, None),
    ]


@pytest.mark.parametrize(
    "visits, reason",
    [
        ([("ck", "d", None, [("/a$b", None, 1)])], "separator"),
        ([("c|k", "d", True, [("/a", 1, None)])], "null_value"),
        ([None], "null_value"),
    ],
)
def test_encoding_rejects_values_that_cannot_round_trip(spark, visits, reason):
    df = make_df(spark, [(visits,)], f"visits {schemas.VISITS}")
    lenient_df = encode_column(df, "visits", PARTNER_VISITS, "text")
    assert rows_of(lenient_df, "reason", "text") == [(reason, None)]
    with pytest.raises(SparkRuntimeException, match=reason):
        encode_column(df, "visits", PARTNER_VISITS, "text", strict=True).collect()


@pytest.mark.parametrize(
    "fields, separators",
    [
        ({}, "|^"),
        ({"x": "float"}, "|^"),
        ({"x": "int"}, "||"),
        ({"x": "int"}, ["|", ""]),
        ({"x": PARTNER_VISITS}, ";*"),
        ({"x": "int"}, ["|", "||"]),
        ({"x": "decimal(2,3)"}, "|^"),
    ],
)
def test_invalid_layouts_are_rejected(fields, separators):
    with pytest.raises(ValueError):
        Layout(fields, *separators)
