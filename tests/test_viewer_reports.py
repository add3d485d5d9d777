"""Reports of one viewer, a period and regions; and the stored KPIs kept up to date."""

import datetime as dt
import os

import pytest

from fieldline.plans import kpis, sales, viewer


@pytest.fixture(scope="module")
def root(data_dir=os.environ["TEST_DATA_DIR"]):
    return os.path.join(data_dir, "sf0.01")


def seen_by(staff, me):
    """Staff ids that a user may see, from the roster's rows."""
    match = {"SR": lambda s: s.staff_id == me.staff_id, "ASM": lambda s: me.staff_id in (s.staff_id, s.supasm_id),
             "RSM": lambda s: me.staff_id in (s.staff_id, s.suprsm_id), "SD": lambda s: me.staff_id in (s.staff_id, s.supsd_id),
             "NPP": lambda s: s.npp_id is not None and s.npp_id == me.npp_id, "ADMIN": lambda s: True}
    return {s.staff_id for s in staff if match[me.user_role](s)}


def test_each_role_sees_its_own_rows(spark, root):
    first, last = dt.date(2019, 3, 10), dt.date(2019, 5, 20)
    t = viewer.tables_in_period(spark, root, first, last)
    company = {(r.staff_id, r.year, r.month): r for r in kpis.rep_monthly_kpis(spark, t).collect()}
    assert company and {(y, m) for _, y, m in company} <= {(2019, m) for m in range(3, 7)}
    sold = sales.store_sales_by_sku(spark, root, first, last).collect()
    staff = t.staff_roster.collect()
    for role in ("SR", "ASM", "RSM", "SD", "NPP", "ADMIN"):
        me = min((s for s in staff if s.user_role == role), key=lambda s: s.username)
        seen = seen_by(staff, me)
        reports = viewer.viewer_reports(spark, root, me.username, first, last)
        # shares stay those of the company
        assert {(r.staff_id, r.year, r.month): r for r in reports["kpis"].collect()} == {k: r for k, r in company.items() if k[0] in seen}
        assert sorted(reports["sales"].collect()) == sorted(r for r in sold if r.salerep_id in seen)
    assert all(report.count() == 0 for report in viewer.viewer_reports(spark, root, "nobody", first, last).values())
