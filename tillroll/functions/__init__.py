"""Column-level building blocks: parsing, exact money arithmetic, calendar
helpers and distributed ranking."""
