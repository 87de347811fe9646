"""Column functions: Avro decoding and encoding, text parsing rules, seeded draws."""
