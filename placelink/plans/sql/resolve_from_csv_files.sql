SELECT * FROM ${on_delivery query=resolve_crosswalk}
