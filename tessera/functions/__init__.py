"""Column expressions: typing of text values, JSON decoding and encoding, calendar and clock helpers."""
