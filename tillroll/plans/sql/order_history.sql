{history}
