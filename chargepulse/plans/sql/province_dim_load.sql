SELECT code, name, line_no FROM dim
