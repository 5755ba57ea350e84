"""CSV round trips of the lead and activity tables."""

from __future__ import annotations

import os
import tempfile

from leadlens.sources.tables import (
    ACTIVITY_SCHEMA,
    LEADS_SCHEMA,
    read_activity,
    read_activity_csv,
    read_leads,
    read_leads_csv,
    write_csv_table,
)
from tests.helpers import spark_rows


def test_csv_round_trip_keeps_every_value(spark, odd):
    for read, read_csv, schema in ((read_leads, read_leads_csv, LEADS_SCHEMA), (read_activity, read_activity_csv, ACTIVITY_SCHEMA)):
        table = read(spark, odd)
        path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "t")
        write_csv_table(table, path)
        back = read_csv(spark, path)
        assert back.schema == schema
        assert sorted(spark_rows(back), key=repr) == sorted(spark_rows(table), key=repr)


def test_csv_with_quoted_commas_and_missing_labels(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "leads.csv")
    with open(path, "w") as f:
        # made-up sign-ups for the test
        f.write("user_id,signup_date,lead_source,required_features\n")
        f.write('USR001,2024-01-05 10:00:00,Referral,"API, SSO"\n')
        f.write("USR002,2024-01-06,,\n")
    rows = {r["user_id"]: r for r in read_leads_csv(spark, path).collect()}
    assert rows["USR001"]["required_features"] == "API, SSO"
    assert rows["USR002"]["lead_source"] is None and rows["USR002"]["signup_date"].hour == 0
