import pytest

from fleetlens.functions.paths import is_well_formed, parse_path, variant_path


def test_plain_and_indexed_steps():
    assert parse_path("cpu.idleTime") == (("cpu", None), ("idleTime", None))
    assert parse_path("  cpu.cores[12].idleTime ") == (("cpu", None), ("cores", 12), ("idleTime", None))
    assert parse_path("arr[1].level42") == (("arr", 1), ("level42", None))


def test_steps_are_not_trimmed_and_keep_case():
    assert parse_path("CPU. idleTime") == (("CPU", None), (" idleTime", None))


@pytest.mark.parametrize(
    "text",
    ["cpu..idleTime", "cpu.", ".cpu", "cpu.cores[x].idleTime", "cpu.cores[1.idleTime", "cpu.cores[0][1].idleTime",
     "cpu.cores[-1].idleTime", "", "   "],
)
def test_malformed_paths_are_rejected(text):
    assert not is_well_formed(text)
    with pytest.raises(ValueError):
        parse_path(text)


def test_variant_path_quotes_keys():
    assert variant_path(parse_path("cpu.cores[1].idleTime")) == "$['cpu']['cores'][1]['idleTime']"
    assert variant_path((("it's", None),)) == "$[\"it's\"]"
