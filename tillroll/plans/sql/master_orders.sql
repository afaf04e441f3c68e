{orders}
