"""Settings shared by the jobs.

One frozen object carries what the ERP keeps in its singleton settings document
and company defaults: accounts, price lists, the claim item, precisions and the
dealers exempt from installation bookkeeping. Operators receive it as an
argument and inject values with ``lit``; nothing reads a global.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    company: str
    company_cost_center: str | None = None
    currency_precision: int = 3
    float_precision: int = 2
    job_codes_item_group: str = "Job Codes"
    parts_buy_back_price_list: str = "Parts Buy Back"
    parts_claim_item: str | None = None
    selling_price_list: str = "Standard Selling"
    after_sales_income_account: str | None = None
    after_sales_cogs_account: str | None = None
    warranty_repair_account: str | None = None
    exempt_customers: tuple[str, ...] = field(default_factory=tuple)
