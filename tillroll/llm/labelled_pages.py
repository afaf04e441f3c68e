"""Small labelled web pages that the main-text model learns from.

They were written for this purpose and show common ways to build a page. The
elements marked ``data-main`` hold the main text, except for those marked
``data-other`` within them.
"""

ARTICLE = [
    "The river rose for three days before it reached the lower town. By then most families had moved their belongings upstairs.",
    "Engineers now want to widen the old canal, which was dug for barges and carries little water today.",
    "Short answer: no.",
    "Yes.",
    "So",
    "Mix the flour with the salt, add the water slowly, and knead the dough until it no longer sticks to your hands.",
    "What the council decided",
    "Ingredients | flour | salt | water | a little oil | two eggs | butter for the tin",
    "Photos from the lower town, taken on the second morning of the flood by readers who stayed at home",
    "Nobody expected the match to last longer than an hour, least of all the players, who had already packed their bags.",
]
NOISE = [
    "Home", "About us", "Log in", "Subscribe to our newsletter", "Read more", "We use cookies to improve this site.",
    "Save up to 40 % on garden chairs this week only.", "All rights reserved.", "Related articles", "Share",
    "I do not agree with this at all, they should have built the dam years ago when it was still cheap.",
]
MENU = "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul>"
REMARK = NOISE[-1]


def layouts(texts: list[str]) -> list[str]:
    a, b, c, d, e, g, h, f = texts[:8]
    return [
        f"<title>{e}</title><header><h2>The Daily</h2><nav>{MENU}</nav></header><div class=ad>{NOISE[6]}</div><article data-main>"
        f"<h1>{e}</h1><p>{a}</p><p>{c}</p><p>{b}</p><p>{g}</p></article><footer><p>&copy; The Daily. {b}</p></footer>",
        f"<title>{e}</title><nav>{MENU}</nav><div class=advert><p>{a}</p></div><article data-main><h1>{e}</h1><p><b>{c}<br>{d}</b><p>{f}<p>{h}"
        f"</article><footer>{c} {NOISE[7]}</footer>",
        f"<div id=header><a href=/>{NOISE[0]}</a></div><div id=content><div class=post data-main><h1>{c}</h1><p>{d}</p><ul><li>{c}</li>"
        f"<li>{f}</li></ul><p>{h}</p></div><div class=comments><h3>Comments</h3><div class=comment><p>{REMARK}</p></div></div></div>",
        f"<main><section data-main><h2>{e}</h2><p>{f}</p><blockquote>{c}</blockquote><p>{a}</p><p>{g}</p></section><aside><h3>{NOISE[8]}</h3>"
        f"<p>{d}</p></aside></main><footer>{MENU}<p>{NOISE[7]}</p></footer>",
        f"<div class='cookie notice'><p>{NOISE[5]} {a}</p><button>Accept</button></div><div role=main class=entry data-main><p>{b}</p>"
        f"<p>{d}</p><table><tr><td>{c}</td></tr></table></div><div class=sidebar><p>{f}</p></div>",
        f"<form><label>Search</label><input></form><article><div class=body data-main><h1>{e}</h1><p>{a}</p><pre>{c}</pre><p>{h}</p></div>"
        f"<form class=newsletter><p>{NOISE[3]}</p><p>{b}</p></form><section class=comments><p>{REMARK}</p><p>{c}</p></section></article>",
        f"<body><table><tr><td class=menu>{MENU}</td><td class=text data-main><p>{d}</p><p>{f}</p><p>{c}</p></td></tr></table>"
        f"<p class=copyright>{NOISE[7]}</p>",
        f"<article><header data-main><h1>{e}</h1></header><div data-main><p>{f}</p><h2>{c}</h2><p>{b}</p><p>{e}</p></div><div class=share>"
        f"<a href=/x>{NOISE[9]}</a></div><aside class=related><a href=/r>{a}</a></aside></article><div class=banner>{NOISE[6]}</div>",
        f"<main data-main><h1>{e}</h1><p>{a}</p><div class=ad data-other>{NOISE[6]}</div><p>{b}</p><div class=advert data-other><p>{d}</p>"
        f"</div><p>{c}</p><nav data-other>{MENU}</nav><p>{g}</p></main><div class=comments><p>{REMARK}</p></div>",
        f"<div class=wrapper><div class=menu>{NOISE[0]} | {NOISE[1]}</div><div class=content data-main><h2>{e}</h2><p>{a}</p><p>{c}</p>"
        f"</div><div class=footer>{h} {NOISE[7]}</div></div>",
        f"<title>{e}</title><body data-main><p>{a}</p><p>{c}</p><p>{h}</p><p>{b}</p>",
        f"<title>{c}</title><div data-main>{d}</div><div data-main>{g}</div>",
    ]


#: Every text stands in every place once, so that texts alone don't tell main text from the rest.
PAGES = [page for i in range(len(ARTICLE)) for page in layouts(ARTICLE[i:] + ARTICLE[:i])]
