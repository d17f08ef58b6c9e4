"""Jobs: compositions of readers, operators and writers for the retail, racing,
stock-price and payments data."""
