{staging}
