{users}
