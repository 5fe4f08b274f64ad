from coverbook.functions.text import (
    null_if_missing,
    proper_name,
    standard_code,
    standard_email,
    standard_gender,
)
from tests.support.expressions import evaluate_expression


def test_standard_code_trims_spaces_but_not_other_whitespace(spark):
    expected = {
        "  in force ": "IN FORCE",
        "lapsed\t": "LAPSED\t",
        "résilié": "RÉSILIÉ",
        "   ": "",
        None: None,
    }
    assert evaluate_expression(spark, standard_code, expected) == expected


def test_proper_name_treats_only_spaces_as_word_boundaries(spark):
    expected = {
        "  ada QUILL ": "Ada Quill",
        "jo-ann o'day": "Jo-ann O'day",
        "ada  quill": "Ada  Quill",
        "ada\tquill": "Ada\tquill",
        "ada\u00a0QUILL": "Ada\u00a0quill",
        "éMILE иВАН": "Émile Иван",
        None: None,
    }
    assert evaluate_expression(spark, proper_name, expected) == expected


def test_standard_email_lowercases_without_validating(spark):
    expected = {" Ada@Example.COM ": "ada@example.com", "NONE": "none", None: None}
    assert evaluate_expression(spark, standard_email, expected) == expected


def test_null_if_missing_matches_only_exact_null_tokens(spark):
    missing = ["N/A", "NULL", "", None]
    preserved = ["n/a", " N/A", "null", " ", "term cover"]
    expected = dict.fromkeys(missing) | {text: text for text in preserved}
    assert evaluate_expression(spark, null_if_missing, expected) == expected


def test_standard_gender_maps_unrecognized_values_to_unknown(spark):
    recognized = {"M": "MALE", "Male": "MALE", "F": "FEMALE", "Female": "FEMALE"}
    expected = recognized | dict.fromkeys(["m", "MALE", " F", "X", "", None], "UNKNOWN")
    assert evaluate_expression(spark, standard_gender, expected) == expected
