SELECT state, source, source_id, anchor_id, margin, probability FROM ${scored features=strict_comparisons pass_no=1}
