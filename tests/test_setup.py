"""Tests for the error reported when the test environment is not configured."""

import pytest

from tests.conftest import data_folder


def test_missing_data_folder_error_names_env_var(monkeypatch):
    monkeypatch.delenv("TEST_DATA_DIR", raising=False)
    with pytest.raises(pytest.fail.Exception, match="Set TEST_DATA_DIR"):
        data_folder("sf0.001")
