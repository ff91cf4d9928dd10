{decode_operational}
