"""tallyhouse: a dimensional sales warehouse built from Spark DataFrame operators.

Raw order lines and customer records arrive as daily files.  The package
stages them with strict typing rules, maintains calendar, customer, product
and geography dimensions with stable surrogate keys, loads a sales fact in
rerunnable daily batches behind a quality gate, and serves sales marts and
reports.  Every step is a DataFrame transformation that Spark plans and
distributes; nothing is collected to the driver except small reports.
"""

__version__ = "0.1.0"
