"""unitledger: after-sales analytics for serialised equipment on Spark.

Gross profit, stock, ledger statements, serial traces, installation,
warranty, service billing and recall campaigns, as DataFrame jobs over an ERP
export.
"""

__version__ = "0.1.0"
