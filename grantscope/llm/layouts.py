"""Labelled web pages for training the main-text model.

The pages are made up here from layout conventions that are common on the
web: containers that hold an article, and regions that surround or interrupt
it.  ``data-region`` marks each region as ``main`` or ``other``.
"""

from __future__ import annotations

from itertools import cycle

#: Opening tags of article containers.
ARTICLES = [
    '<article>', '<article class="post">', '<main>', '<main id="content"><article>', '<div class="content">', '<div id="main-content">',
    '<div class="entry-content">', '<div class="post-body">', '<div class="article-body">', '<section class="story">', '<div class="text">',
    '<div class="page"><div class="body">', '<div itemprop="articleBody">', '<div role="main">', '<div>', '<section>', '<td class="article">',
    '<div class="inhalt">', '<div id="artikel">', '<div class="beitrag">', '<div class="contenu">', '<div class="contenido">', '<div id="articolo">', '<div class="conteudo">',
    '<div>', '<div>',
]

#: Regions outside the main text, by what they hold: opening tags.
OTHERS = {
    "links": [
        '<nav>', '<nav class="menu">', '<div class="nav">', '<div id="menu">', '<ul class="navigation">', '<div class="breadcrumbs">', '<div role="navigation">',
        '<div class="related">', '<section class="recommended">', '<div class="tags">', '<div class="pagination">', '<aside class="links">', '<div class="toc">',
        '<div class="social">', '<div class="share-buttons">', '<nav class="breadcrumb">', '<div class="most-read">', '<div class="topbar">', '<ul class="menu">', '<p class="tags">', '<td class="nav">',
    ],
    "text": [
        '<header>', '<header>', '<header>', '<header class="site-header">', '<div id="header">', '<div class="masthead">', '<div class="ad">', '<div class="ads">', '<div class="advert">',
        '<div class="advertisement">', '<div class="sponsored">', '<div class="promo">', '<div id="banner">', '<aside>', '<aside class="sidebar">',
        '<div class="sidebar">', '<div id="side">', '<div class="widget">', '<div class="cookie-notice">', '<div class="notice">', '<div class="gdpr consent">',
        '<div class="alert">', '<div class="popup modal">', '<div class="newsletter">', '<div class="subscribe paywall">', '<div role="banner">',
        '<div role="complementary">', '<div role="alert">', '<dialog>', '<p class="ad">', '<p class="notice">', '<div class="disclaimer">', '<div class="author-bio">', '<div class="hidden">',
    ],
    "form": ['<form>', '<form class="search">', '<form id="login">', '<div class="search-form"><form>', '<fieldset>', '<div class="signup"><form>'],
    "comments": [
        '<div class="comments">', '<section id="comments">', '<div class="comment-list">', '<ol class="comments">', '<section class="discussion">',
        '<div id="disqus_thread">', '<div class="replies">', '<div class="user-comments">', '<aside class="comments">', '<section class="responses">', '<div class="reviews">',
    ],
    "footer": ['<footer>', '<div id="footer">', '<div class="footer">', '<footer class="site-footer">', '<div class="copyright">', '<div class="legal">', '<div role="contentinfo">'],
}

#: Names that sites in German, French, Spanish, Italian, Portuguese and Dutch give to such regions.
FOREIGN = {
    "links": "navigationsleiste hauptmenue fil-ariane navegacion menu-principal navigazione navegacao broodkruimel verwandte-artikel articles-lies relacionados correlati gerelateerd kruimelpad",
    "text": "werbung anzeige reklame publicite annonce publicidad anuncio pubblicita publicidade advertentie seitenleiste randspalte barre-laterale barra-lateral zijbalk"
    " hinweis avis aviso avviso melding mededeling kopfzeile en-tete encabezado cabecera intestazione cabecalho",
    "form": "anmeldung suche inscription recherche busqueda suscripcion ricerca iscrizione zoeken aanmelden",
    "comments": "kommentare leserkommentare commentaires reactions comentarios opiniones commenti reacties talkback leserbriefe feedback guestbook",
    "footer": "fusszeile impressum pied-de-page mentions-legales pie-de-pagina aviso-legal piede rodape voettekst",
}
for _kind, _names in FOREIGN.items():
    OTHERS[_kind] += [f'<div class="{x}">' for x in _names.split()]

_LONG = "<p>The river rose for three days, and the people of the lower town carried what they could, mostly books, up the hill.</p>"
_BODIES = [
    "<h1>A flood</h1>" + 3 * _LONG,
    "<h1>A <em>flood</em></h1><p>Short.</p>" + _LONG + "<h2>Later</h2><ul><li>Boats came, slowly, from the north.</li><li>Bread</li></ul>" + _LONG,
    _LONG + "<blockquote><p>We waited, she said.</p></blockquote><p>It <a href='/x'>rained</a> again.</p><p><a href='/y'>A source</a></p>" + _LONG,
    "<header><h1>A flood</h1></header><div>" + 2 * _LONG + "</div><pre>level 3 m</pre><table><tr><th>Day</th><td>4 m</td></tr></table>",
    "<h2>A flood</h2>The first street was dry by noon, but nobody, it seems, went home.<br>Then it was night.<div>The water, brown and loud, left on Monday.</div>",
    "<div><div>" + 2 * _LONG + "</div></div><section><h3>After</h3>" + _LONG + "</section><figure><figcaption>The bridge</figcaption></figure><p>End.</p>",
    "<h1>A flood</h1><div>One night.</div><div>Then, by noon, it was over.</div><div><p>So they say.</p></div><ul><li>Boats</li></ul><h4>End</h4>",
]
_FILLS = {
    "links": "<ul><li><a href='/a'>News</a></li><li><a href='/b'>Sport and leisure</a></li><li><a href='/c'>About</a></li></ul>",
    "text": "<h3>Offer</h3><p>We use your visit to show you a better deal today. Read on, or close this.</p>",
    "form": "<label>Email</label><input name='q'><select><option>One</option></select><textarea>Say something</textarea><button>Send</button>",
    "comments": "<h3>2 comments</h3><div class='comment'><b>Ann</b><p>I was there, and it was worse than you write.</p></div><div><p>Thanks for this!</p></div>",
    "posts": 3 * "<div class='k'><span>Ann, Monday</span><p>I was there, and it was worse than you write.</p></div>",
    "footer": "<p>&copy; 2024 The Paper. All rights reserved. <a href='/imprint'>Imprint</a></p>",
}


def _region(opening: str, inner: str, label: str) -> str:
    """``inner`` within the elements that ``opening`` opens, marked with its label."""
    names = [part.split(">")[0].split()[0] for part in opening.split("<")[1:]]
    return opening.replace(">", f' data-region="{label}">') + inner + "".join(f"</{x}>" for x in reversed(names))


def labelled_pages() -> list[str]:
    """Three pages for each pair of an article container and an article, with changing regions around and inside it."""
    # Half of the regions hold plain words alone, so that their names count whatever is in them.
    # Pages take three of a kind; no kind's number is a multiple of that, so each region meets others every time.
    regions = {kind: cycle([_region(x, fill, "other") for fill in (_FILLS[kind], "Some words") for x in openings]) for kind, openings in OTHERS.items()}
    # Comments show by their shape too, whatever they are called.
    posts = cycle([_region(x, _FILLS["posts"], "other") for x in ("<div>", '<div class="comments">', "<section>", "<ul>")])
    pages = []
    for body in 3 * _BODIES:
        for opening in ARTICLES:
            take = {kind: [next(x) for _ in range(3)] for kind, x in regions.items()}
            within = take[("text", "links", "text", "form")[len(pages) % 4]][0]
            inside = body.replace("</p>", "</p>" + within, 1) if len(pages) % 5 else body
            inside += (take["links"][0] + take["comments"][0]) * (len(pages) % 3 == 0)
            article = _region(opening, inside, "main")
            around = take["text"][1] + take["links"][1] + take["form"][0], take["text"][2] + (next(posts) if len(pages) % 2 else take["comments"][1]) + take["form"][1] + take["footer"][0]
            wrapped = f'<div class="wrapper" data-region="main">{article}</div>' if len(pages) % 2 else article
            pages.append(f'<html data-region="main"><body data-region="main">{around[0]}{wrapped}{around[1]}</body></html>')
    return pages
