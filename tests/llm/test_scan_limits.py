"""Inputs that once were slow, leaked markup or found nothing. All credentials are made up for the tests."""

from __future__ import annotations

import os
import subprocess
import sys
import time
import zipfile
from pathlib import Path

import pytest

from pricedrift.llm import license_scan
from pricedrift.llm.main_text import extract_text
from pricedrift.llm.secret_scan import find_secrets


def seconds(work):
    start = time.perf_counter()
    work()
    return time.perf_counter() - start


def test_markup_in_attributes_is_no_text():
    page = '<article><p data-x="<b>hi</b>">Real text of a page.<img alt=\'a > b < c\'> More of it.</p></article>'
    assert extract_text(page) == "Real text of a page. More of it."


@pytest.mark.parametrize("unit", ["<p title=\"x>", "<p title='x>", "<a \"><b '>", "<a '' \"><i "])
def test_unclosed_quotes_take_linear_time(unit):
    small, large = (min(seconds(lambda: extract_text(unit * n)) for _ in range(3)) for n in (4_000, 32_000))
    assert large < 30 * small + 0.2


def test_unfinished_keys_take_linear_time():
    header = "-----BEGIN RSA PRIVATE KEY-----\nMIIB"
    assert seconds(lambda: find_secrets(header * (2**20 // len(header)))) < 1
    key = f"{header}abc+/=\n-----END RSA PRIVATE KEY-----"
    assert find_secrets(f"{header} {key}") == [("key_block", len(header) + 1, len(header) + 1 + len(key))]


def test_tokens_by_prefix():
    tokens = [
        "xoxb-" + "1234567890-abcdefABCDEF", "sk_" + "live_" + "aZ" * 12, "AIza" + "Sy" + "b-_" * 11, "glpat-" + "Zx9_" * 5,
        "eyJ" + "hbGciOiJI" + "." + "eyJ" + "zdWIiOiIx" + "." + "c2lnbmF0dXJl" * 2,
    ]
    for token in tokens:
        assert find_secrets(f"see {token} ok") == [("token", 4, 4 + len(token))]
    assert find_secrets("xoxb-short eyJustAWord.eyJ AIzaTooShort") == []
    assert seconds(lambda: find_secrets("eyJ" * 300_000)) < 2


def test_whole_licenses_are_found_from_a_zip(tmp_path):
    package = Path(license_scan.__file__).parents[2]
    archive = tmp_path / "package.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for path in (package / "pricedrift").rglob("*"):
            if path.suffix in (".py", ".txt"):
                out.write(path, path.relative_to(package))
    code = "from pricedrift.llm import license_scan as s; assert '.zip' in s.__file__; print(sorted({k for k, _ in s.known_licenses()} & {'gpl-3', 'agpl-3', 'mpl-2'}))"
    shown = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env={**os.environ, "PYTHONPATH": str(archive)}, capture_output=True, text=True, check=True)
    assert "['agpl-3', 'gpl-3', 'mpl-2']" in shown.stdout
