"""Queries built on the XML parsers, against brute-force pandas versions."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from fleetscope.plans import telemetry
from tests import xml_oracle
from tests.compare import assert_same_rows


def _key(s):
    return None if s is None or pd.isna(s) else s.rstrip(" ").lower()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unapproved_role_grants(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    log = xml_oracle.security_log(os.path.join(root, "ddl_events.parquet"))
    allow = pd.read_parquet(os.path.join(root, "admin_allowlist.parquet"))
    approved = {
        (_key(r.server_name), _key(r.login_name))
        for r in allow.itertuples()
        if r.server_name is not None and r.login_name is not None and not pd.isna(r.login_name)
    }
    expected = [
        (e[0], e[1], e[2], e[3], e[6])
        for e in log
        if e[4] == "ADD_SERVER_ROLE_MEMBER" and e[6] is not None and (_key(e[1]), _key(e[6])) not in approved
    ]
    assert expected or folder == "odd"
    assert_same_rows(telemetry.unapproved_role_grants(spark, root).collect(), expected, "role grants")
